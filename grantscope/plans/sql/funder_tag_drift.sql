-- Tags that only one of two successive loads has.
WITH
loads AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS before
    FROM (SELECT DISTINCT (ingested_at AT TIME ZONE 'UTC')::DATE AS day FROM all_tag_loads)
),
tags AS (
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, project_id, keyword, lead_funder, category
    FROM all_tag_loads
    QUALIFY row_number() OVER (PARTITION BY day, project_id, keyword ORDER BY ingested_at DESC, row_seq DESC) = 1
),
drift AS (
    SELECT l.day AS load_date, l.before, t.*, 'appeared' AS change
    FROM loads l JOIN tags t ON t.day = l.day
    WHERE l.before IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM tags o WHERE o.day = l.before AND o.project_id = t.project_id AND o.keyword = t.keyword)
    UNION ALL
    SELECT l.day, l.before, t.*, 'disappeared'
    FROM loads l JOIN tags t ON t.day = l.before
    WHERE NOT EXISTS (SELECT 1 FROM tags o WHERE o.day = l.day AND o.project_id = t.project_id AND o.keyword = t.keyword)
),
projects AS (
    SELECT DISTINCT project_id, (ingested_at AT TIME ZONE 'UTC')::DATE AS day FROM project_loads
)
SELECT
    load_date, lead_funder, project_id, keyword, category, change,
    EXISTS (SELECT 1 FROM projects p WHERE p.project_id = drift.project_id AND p.day = load_date)
        AND EXISTS (SELECT 1 FROM projects p WHERE p.project_id = drift.project_id AND p.day = before) AS project_in_both
FROM drift
