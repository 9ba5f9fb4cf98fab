-- Newest wide project row per project among rows naming a funder.
WITH
latest_projects AS (
    SELECT project_id, title, status, lead_funder, grant_category, department, start_date, end_date, project_url, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY ingested_at DESC, row_seq DESC) AS rn
        FROM project_loads
        WHERE lead_funder IS NOT NULL
    )
    WHERE rn = 1
)
SELECT * FROM latest_projects
