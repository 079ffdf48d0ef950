-- Distinct questions per normalised tag; tag Ids matching no question counted apart.
WITH p AS (
    SELECT DISTINCT Id AS question_id, lower(regexp_replace(Tag, '^\s+|\s+$', '', 'g')) AS tag FROM post_tags
), pp AS (SELECT * FROM p WHERE tag IS NOT NULL AND tag <> ''),
q AS (SELECT DISTINCT Id FROM questions)
SELECT tag, count(*) FILTER (WHERE q.Id IS NOT NULL) AS n_questions,
       count(*) FILTER (WHERE q.Id IS NULL) AS n_orphan_ids
FROM pp LEFT JOIN q ON pp.question_id = q.Id GROUP BY tag
