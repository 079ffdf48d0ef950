-- Distinct answers and the smallest answer Id per distinct question Id.
WITH q AS (SELECT DISTINCT Id AS question_id FROM questions),
a AS (SELECT ParentId AS question_id, count(DISTINCT Id) AS n, min(Id) AS f FROM answers GROUP BY ParentId)
SELECT q.question_id, COALESCE(a.n, 0) AS n_answers, a.f AS first_answer_id
FROM q LEFT JOIN a ON q.question_id = a.question_id
