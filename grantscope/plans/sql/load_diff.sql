-- Projects added, removed or changed between the two latest load days.
WITH
days AS (SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS d, * FROM project_loads),
top2 AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS k FROM (SELECT DISTINCT d FROM days)),
per_day AS (
    SELECT * FROM (
        SELECT days.*, top2.k, row_number() OVER (PARTITION BY project_id, days.d ORDER BY ingested_at DESC, row_seq DESC) AS rn
        FROM days JOIN top2 USING (d) WHERE top2.k <= 2 AND (SELECT count(*) FROM top2) >= 2
    ) WHERE rn = 1
),
cmp AS (
    SELECT coalesce(n.project_id, o.project_id) AS project_id, n.project_id IS NOT NULL AS on_new, o.project_id IS NOT NULL AS on_old,
        list_filter([
            CASE WHEN n.title IS DISTINCT FROM o.title THEN 'title' END,
            CASE WHEN n.status IS DISTINCT FROM o.status THEN 'status' END,
            CASE WHEN n.lead_funder IS DISTINCT FROM o.lead_funder THEN 'lead_funder' END,
            CASE WHEN n.grant_category IS DISTINCT FROM o.grant_category THEN 'grant_category' END,
            CASE WHEN n.department IS DISTINCT FROM o.department THEN 'department' END,
            CASE WHEN n.start_date IS DISTINCT FROM o.start_date THEN 'start_date' END,
            CASE WHEN n.end_date IS DISTINCT FROM o.end_date THEN 'end_date' END
        ], lambda x: x IS NOT NULL) AS diff
    FROM (SELECT * FROM per_day WHERE k = 1) AS n
    FULL OUTER JOIN (SELECT * FROM per_day WHERE k = 2) AS o USING (project_id)
)
SELECT project_id,
    CASE WHEN on_new AND NOT on_old THEN 'added' WHEN on_old AND NOT on_new THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN on_new AND on_old THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM cmp
WHERE NOT (on_new AND on_old) OR len(diff) > 0
