-- Rows per table and class of the score text.
WITH k AS (
    SELECT 'questions' AS table_name, Score FROM questions
    UNION ALL
    SELECT 'answers', Score FROM answers
)
SELECT table_name,
       CASE WHEN Score IS NULL THEN 'null'
            WHEN NOT regexp_matches(Score, '[0-9]') THEN 'no_digit'
            WHEN regexp_matches(Score, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'number'
            ELSE 'invalid' END AS score_class,
       count(*) AS n_rows
FROM k GROUP BY ALL
