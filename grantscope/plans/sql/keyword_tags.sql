-- One-funder keyword tags with the technical-abstract flag.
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
)
SELECT * FROM keyword_tags
