-- First and last load of each project-keyword tag and its number of loads.
WITH
tags AS (SELECT project_id, keyword, ingested_at FROM all_tag_loads)
SELECT project_id, keyword, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(DISTINCT ingested_at)::BIGINT AS loads
FROM tags GROUP BY 1, 2
