-- Current projects after merging every load, newer NULLs included.
WITH
days AS (SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS d, * FROM project_loads)
SELECT project_id, title, status, lead_funder, grant_category, department, start_date, end_date, project_url, ingested_at, in_latest_load
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY project_id ORDER BY ingested_at DESC, row_seq DESC) AS rn,
        coalesce(max(d) OVER (PARTITION BY project_id) = (SELECT max(d) FROM days), false) AS in_latest_load
    FROM days
)
WHERE rn = 1
