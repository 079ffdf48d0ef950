-- Tag rows with an empty normalised tag, or else an Id that matches no question.
WITH q AS (SELECT DISTINCT Id FROM questions),
t AS (
    SELECT p.Id AS question_id, p.Tag AS tag,
           lower(regexp_replace(p.Tag, '^\s+|\s+$', '', 'g')) AS norm, q.Id AS known
    FROM post_tags p LEFT JOIN q ON p.Id = q.Id
)
SELECT question_id, tag,
       CASE WHEN norm IS NULL OR norm = '' THEN 'empty_tag'
            WHEN known IS NULL THEN 'unknown_question' END AS reason
FROM t
WHERE norm IS NULL OR norm = '' OR known IS NULL
