-- Distinct (question Id, trimmed lower-case tag) pairs with their source row counts.
WITH p AS (
    SELECT Id AS question_id, lower(regexp_replace(Tag, '^\s+|\s+$', '', 'g')) AS tag FROM post_tags
)
SELECT question_id, tag, count(*) AS n_source_rows
FROM p WHERE tag IS NOT NULL AND tag <> '' GROUP BY question_id, tag
