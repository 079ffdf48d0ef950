-- Mean kept question and answer score per owner text.
WITH k AS (
    SELECT OwnerUserId AS user_id, true AS q, CAST(Score AS DOUBLE) AS s
    FROM questions WHERE regexp_matches(Score, '[0-9]+')
    UNION ALL
    SELECT OwnerUserId, false, CAST(Score AS DOUBLE)
    FROM answers WHERE regexp_matches(Score, '[0-9]+')
)
SELECT user_id, avg(s) FILTER (WHERE q) AS avg_question_score, avg(s) FILTER (WHERE NOT q) AS avg_answer_score,
       count(*) FILTER (WHERE q) AS n_questions, count(*) FILTER (WHERE NOT q) AS n_answers
FROM k GROUP BY user_id
