-- Every status change between successive loads.
WITH
ordered AS (
    SELECT project_id, row_seq, ingested_at, status,
           lag(status) OVER (PARTITION BY project_id ORDER BY ingested_at, row_seq) AS prev
    FROM project_loads WHERE status IS NOT NULL
)
SELECT project_id, row_seq, ingested_at AS changed_at, prev AS from_status, status AS to_status
FROM ordered WHERE prev IS NOT NULL AND prev <> status
