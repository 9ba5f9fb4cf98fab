-- Declared accepted-value tests, one row per offending value.
WITH
latest_funder_tags AS (
    SELECT project_id, title, status, lead_funder, grant_category, start_date, end_date, category, keyword, found_in, project_url, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, keyword ORDER BY ingested_at DESC, row_seq DESC) AS rn
        FROM funder_tag_loads
        WHERE lead_funder = 'Applied Innovation Fund'
    )
    WHERE rn = 1
),
latest_all_tags AS (
    SELECT project_id, title, status, lead_funder, grant_category, start_date, end_date, category, keyword, found_in, project_url, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, keyword ORDER BY ingested_at DESC, row_seq DESC) AS rn
        FROM all_tag_loads
    )
    WHERE rn = 1
),
latest_projects AS (
    SELECT project_id, title, status, lead_funder, grant_category, department, start_date, end_date, project_url, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY ingested_at DESC, row_seq DESC) AS rn
        FROM project_loads
        WHERE lead_funder IS NOT NULL
    )
    WHERE rn = 1
),
keyword_tags AS (
    SELECT *, coalesce(contains(found_in, 'techAbstractText'), false) AS is_tech_abstract_signal
    FROM latest_funder_tags
),
all_keyword_tags AS (
    SELECT *, coalesce(contains(found_in, 'techAbstractText'), false) AS is_tech_abstract_signal
    FROM latest_all_tags
),
project_signal AS (
    SELECT
        project_id,
        max(title) AS title,
        max(status) AS status,
        max(lead_funder) AS lead_funder,
        max(grant_category) AS grant_category,
        max(start_date) AS start_date,
        max(end_date) AS end_date,
        count(DISTINCT category)::BIGINT AS compute_score,
        count(DISTINCT keyword)::BIGINT AS keyword_count,
        string_agg(DISTINCT category, ', ' ORDER BY category) AS categories_flagged,
        string_agg(DISTINCT keyword, ', ' ORDER BY keyword) AS keywords_matched,
        max(project_url) AS project_url,
        max(ingested_at) AS ingested_at,
        CASE count(DISTINCT category) WHEN 4 THEN 'Critical' WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' ELSE 'None' END AS priority,
        coalesce(max(start_date) BETWEEN current_date - 365 AND current_date + 90, false) AS starting_soon,
        (max(start_date) - current_date)::BIGINT AS days_to_start
    FROM keyword_tags
    GROUP BY project_id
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
quarterly AS (
    SELECT category, date_trunc('quarter', start_date)::DATE AS quarter, count(DISTINCT project_id)::BIGINT AS projects_funded
    FROM all_keyword_tags
    WHERE start_date IS NOT NULL
    GROUP BY 1, 2
),
baselined AS (
    SELECT
        *,
        avg(projects_funded) OVER (PARTITION BY category ORDER BY quarter ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS trailing_baseline,
        count(*) OVER (PARTITION BY category ORDER BY quarter ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)::BIGINT AS baseline_quarters_available
    FROM quarterly
),
growth_trends AS (
    SELECT
        category, quarter, projects_funded, trailing_baseline, baseline_quarters_available,
        CASE WHEN baseline_quarters_available >= 2 AND trailing_baseline IS NOT NULL AND trailing_baseline <> 0
             THEN round((projects_funded - trailing_baseline) / trailing_baseline * 100, 1) + 0.0 END AS growth_rate_pct,
        coalesce(baseline_quarters_available >= 2 AND trailing_baseline > 0
                 AND (projects_funded - trailing_baseline) / trailing_baseline > 0.25, false) AS is_accelerating
    FROM baselined
)
SELECT 'latest_funder_tags' AS table_name, 'category' AS column_name, category AS bad_value, count(*)::BIGINT AS rows FROM latest_funder_tags WHERE category IS NOT NULL AND category NOT IN ('ML_AI', 'HPC_Simulation', 'Data_Intensive', 'Cloud_Infrastructure') GROUP BY category
UNION ALL
SELECT 'latest_all_tags' AS table_name, 'category' AS column_name, category AS bad_value, count(*)::BIGINT AS rows FROM latest_all_tags WHERE category IS NOT NULL AND category NOT IN ('ML_AI', 'HPC_Simulation', 'Data_Intensive', 'Cloud_Infrastructure') GROUP BY category
UNION ALL
SELECT 'keyword_tags' AS table_name, 'category' AS column_name, category AS bad_value, count(*)::BIGINT AS rows FROM keyword_tags WHERE category IS NOT NULL AND category NOT IN ('ML_AI', 'HPC_Simulation', 'Data_Intensive', 'Cloud_Infrastructure') GROUP BY category
UNION ALL
SELECT 'all_keyword_tags' AS table_name, 'category' AS column_name, category AS bad_value, count(*)::BIGINT AS rows FROM all_keyword_tags WHERE category IS NOT NULL AND category NOT IN ('ML_AI', 'HPC_Simulation', 'Data_Intensive', 'Cloud_Infrastructure') GROUP BY category
UNION ALL
SELECT 'growth_trends' AS table_name, 'category' AS column_name, category AS bad_value, count(*)::BIGINT AS rows FROM growth_trends WHERE category IS NOT NULL AND category NOT IN ('ML_AI', 'HPC_Simulation', 'Data_Intensive', 'Cloud_Infrastructure') GROUP BY category
UNION ALL
SELECT 'project_signal', 'priority', priority, count(*)::BIGINT FROM project_signal WHERE priority IS NOT NULL AND priority NOT IN ('Critical', 'High', 'Medium', 'Low', 'None') GROUP BY priority
