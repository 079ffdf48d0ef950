-- Distinct asking, answering and both-sides owners per creation-year text.
WITH u AS (
    SELECT split_part(CreationDate, '-', 1) AS year, OwnerUserId AS o, true AS q FROM questions
    UNION ALL
    SELECT split_part(CreationDate, '-', 1), OwnerUserId, false FROM answers
), g AS (
    SELECT year, o, bool_or(q) AS asked, bool_or(NOT q) AS answered FROM u GROUP BY year, o
)
SELECT year, count(o) FILTER (WHERE asked) AS question_users,
       count(o) FILTER (WHERE answered) AS answer_users,
       count(o) FILTER (WHERE asked AND answered) AS both_users
FROM g GROUP BY year
