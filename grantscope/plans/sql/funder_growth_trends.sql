-- Quarterly distinct projects per funder and category against the trailing four-row baseline.
WITH
latest_all_tags AS (
    SELECT project_id, title, status, lead_funder, grant_category, start_date, end_date, category, keyword, found_in, project_url, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, keyword ORDER BY ingested_at DESC, row_seq DESC) AS rn
        FROM all_tag_loads
    )
    WHERE rn = 1
),
all_keyword_tags AS (
    SELECT *, coalesce(contains(found_in, 'techAbstractText'), false) AS is_tech_abstract_signal
    FROM latest_all_tags
),
quarterly AS (
    SELECT lead_funder, category, date_trunc('quarter', start_date)::DATE AS quarter, count(DISTINCT project_id)::BIGINT AS projects_funded
    FROM all_keyword_tags
    WHERE start_date IS NOT NULL AND lead_funder IS NOT NULL
    GROUP BY 1, 2, 3
),
baselined AS (
    SELECT
        *,
        avg(projects_funded) OVER (PARTITION BY lead_funder, category ORDER BY quarter ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS trailing_baseline,
        count(*) OVER (PARTITION BY lead_funder, category ORDER BY quarter ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)::BIGINT AS baseline_quarters_available
    FROM quarterly
),
growth_trends AS (
    SELECT
        lead_funder, category, quarter, projects_funded, trailing_baseline, baseline_quarters_available,
        CASE WHEN baseline_quarters_available >= 2 AND trailing_baseline IS NOT NULL AND trailing_baseline <> 0
             THEN round((projects_funded - trailing_baseline) / trailing_baseline * 100, 1) + 0.0 END AS growth_rate_pct,
        coalesce(baseline_quarters_available >= 2 AND trailing_baseline > 0
                 AND (projects_funded - trailing_baseline) / trailing_baseline > 0.25, false) AS is_accelerating
    FROM baselined
)
SELECT * FROM growth_trends
