-- Selected landscape projects per start year and funder.
WITH
latest_projects AS (
    SELECT project_id, title, status, lead_funder, grant_category, department, start_date, end_date, project_url, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY ingested_at DESC, row_seq DESC) AS rn
        FROM project_loads
        WHERE lead_funder IS NOT NULL
    )
    WHERE rn = 1
),
funding_landscape AS (
    SELECT
        *,
        year(start_date)::BIGINT AS start_year,
        year(end_date)::BIGINT AS end_year,
        (12 * (year(end_date) - year(start_date)) + month(end_date) - month(start_date))::BIGINT AS duration_months,
        coalesce(start_date BETWEEN current_date - 730 AND current_date, false) AS started_last_2_years,
        coalesce(start_date <= current_date AND current_date <= end_date, false) AS currently_active,
        coalesce(start_date BETWEEN current_date AND current_date + 180, false) AS starting_soon
    FROM latest_projects
),
selected AS (
    SELECT * FROM funding_landscape
    WHERE lead_funder IS NOT NULL AND grant_category IS NOT NULL AND start_year IS NOT NULL
)
SELECT start_year, lead_funder, count(*)::BIGINT AS projects
FROM selected WHERE start_year IS NOT NULL GROUP BY 1, 2
