-- Newest one-funder tag row per project and keyword, filtered to the funder first.
WITH
latest_funder_tags AS (
    SELECT project_id, title, status, lead_funder, grant_category, start_date, end_date, category, keyword, found_in, project_url, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, keyword ORDER BY ingested_at DESC, row_seq DESC) AS rn
        FROM funder_tag_loads
        WHERE lead_funder = 'Applied Innovation Fund'
    )
    WHERE rn = 1
)
SELECT * FROM latest_funder_tags
