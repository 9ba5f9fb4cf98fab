-- All-funder keyword tags with the technical-abstract flag.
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
)
SELECT * FROM all_keyword_tags
