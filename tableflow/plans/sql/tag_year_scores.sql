-- Mean kept question score per (normalised tag, creation-year text).
WITH p AS (
    SELECT DISTINCT Id AS question_id, lower(regexp_replace(Tag, '^\s+|\s+$', '', 'g')) AS tag FROM post_tags
), pp AS (SELECT * FROM p WHERE tag IS NOT NULL AND tag <> ''),
k AS (
    SELECT Id, split_part(CreationDate, '-', 1) AS year, CAST(Score AS DOUBLE) AS s
    FROM questions WHERE regexp_matches(Score, '[0-9]+')
)
SELECT pp.tag, k.year, avg(k.s) AS avg_score, count(*) AS n_rows
FROM k JOIN pp ON pp.question_id = k.Id GROUP BY pp.tag, k.year
