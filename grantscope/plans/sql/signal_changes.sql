-- Projects new in the signal of today, or with another priority or alert than a week ago.
WITH
days AS (
    SELECT current_date AS as_of, true AS is_now
    UNION ALL
    SELECT current_date - 7, false
),
latest AS (
    SELECT d.as_of, d.is_now, t.*
    FROM days d
    JOIN funder_tag_loads t ON (t.ingested_at AT TIME ZONE 'UTC')::DATE <= d.as_of AND t.lead_funder = 'Applied Innovation Fund'
    QUALIFY row_number() OVER (PARTITION BY d.is_now, project_id, keyword ORDER BY ingested_at DESC, row_seq DESC) = 1
),
signal AS (
    SELECT
        is_now, project_id, max(title) AS title, max(start_date) AS start_date,
        count(DISTINCT category)::BIGINT AS compute_score,
        CASE count(DISTINCT category) WHEN 4 THEN 'Critical' WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' ELSE 'None' END AS priority,
        coalesce(max(start_date) BETWEEN any_value(as_of) - 365 AND any_value(as_of) + 90, false) AS starting_soon,
        (max(start_date) - any_value(as_of))::BIGINT AS days_to_start
    FROM latest
    GROUP BY is_now, project_id
)
SELECT
    n.project_id, n.title, n.start_date, n.compute_score, n.priority, n.starting_soon, n.days_to_start,
    p.compute_score AS previous_score, p.priority AS previous_priority, p.starting_soon AS previous_starting_soon
FROM (SELECT * FROM signal WHERE is_now) n
LEFT JOIN (SELECT * FROM signal WHERE NOT is_now) p USING (project_id)
WHERE p.project_id IS NULL OR n.priority <> p.priority OR n.starting_soon <> p.starting_soon
