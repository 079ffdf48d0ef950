-- Question and answer rows per creation-year text.
WITH k AS (
    SELECT split_part(CreationDate, '-', 1) AS year, true AS q FROM questions
    UNION ALL
    SELECT split_part(CreationDate, '-', 1), false FROM answers
)
SELECT year, count(*) FILTER (WHERE q) AS n_questions, count(*) FILTER (WHERE NOT q) AS n_answers
FROM k GROUP BY year
