-- Selected projects per ordered category pair, zero-filled.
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
keyword_tags AS (
    SELECT *, coalesce(contains(found_in, 'techAbstractText'), false) AS is_tech_abstract_signal
    FROM latest_funder_tags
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
selected AS (
    SELECT s.*
    FROM project_signal AS s
    WHERE s.priority IN ('Critical', 'High', 'Medium', 'Low')
      AND s.status IS NOT NULL
      AND s.grant_category IS NOT NULL
      AND s.start_date IS NOT NULL
      AND EXISTS (SELECT 1 FROM keyword_tags AS t WHERE t.project_id = s.project_id AND t.category IS NOT NULL)
)
, axes AS (SELECT DISTINCT category FROM keyword_tags WHERE category IS NOT NULL),
flags AS (
    SELECT DISTINCT s.project_id, trim(part) AS category
    FROM selected AS s, unnest(string_split(s.categories_flagged, ',')) AS u(part)
    WHERE trim(part) IN (SELECT category FROM axes)
),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS n
    FROM flags AS a JOIN flags AS b USING (project_id)
    GROUP BY 1, 2
)
SELECT x.category AS category_a, y.category AS category_b, coalesce(p.n, 0)::BIGINT AS projects
FROM axes AS x CROSS JOIN axes AS y
LEFT JOIN pairs AS p ON p.category_a = x.category AND p.category_b = y.category
