-- Normalised taxonomy: trimmed, lower-cased, first entry per keyword.
WITH
cleaned AS (
    SELECT lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS keyword, category, position::INTEGER AS position
    FROM keyword_taxonomy
)
SELECT keyword, arg_min(category, position) AS category, min(position)::INTEGER AS position
FROM cleaned WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword
