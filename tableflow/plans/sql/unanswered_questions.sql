-- Distinct question Ids no answer points to, with their row counts.
SELECT Id AS question_id, count(*) AS n_rows
FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.ParentId = q.Id)
GROUP BY Id
