-- Running, starting and ending tagged projects per category, counted month by month.
WITH
latest AS (
    SELECT *
    FROM funder_tag_loads
    WHERE lead_funder = 'Applied Innovation Fund'
    QUALIFY row_number() OVER (PARTITION BY project_id, keyword ORDER BY ingested_at DESC, row_seq DESC) = 1
),
dated AS (
    SELECT project_id, date_trunc('month', max(start_date))::DATE AS first, date_trunc('month', max(end_date))::DATE AS last
    FROM latest
    GROUP BY project_id
    HAVING max(start_date) <= max(end_date)
),
running AS (
    SELECT DISTINCT category, project_id, first, last, unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS month
    FROM latest
    JOIN dated USING (project_id)
)
SELECT
    category, month, count(*)::BIGINT AS active_projects,
    count(*) FILTER (WHERE month = first)::BIGINT AS starting_projects,
    count(*) FILTER (WHERE month = last)::BIGINT AS ending_projects
FROM running
GROUP BY category, month
