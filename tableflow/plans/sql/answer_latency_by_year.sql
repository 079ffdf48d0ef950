-- Hours from a question's earliest exact ISO instant to each answer's, per answer year text.
WITH q AS (
    SELECT Id, min(try_strptime(CreationDate, '%Y-%m-%dT%H:%M:%SZ')) AS q_at
    FROM questions
    WHERE regexp_full_match(CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
      AND try_strptime(CreationDate, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
    GROUP BY Id
), a AS (
    SELECT ParentId, split_part(CreationDate, '-', 1) AS year,
           try_strptime(CreationDate, '%Y-%m-%dT%H:%M:%SZ') AS a_at
    FROM answers
    WHERE regexp_full_match(CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
), l AS (
    SELECT a.year, date_diff('second', q.q_at, a.a_at) / 3600.0 AS lag
    FROM a JOIN q ON a.ParentId = q.Id
    WHERE a.a_at IS NOT NULL
)
SELECT year, count(*) AS n_answers, count(*) FILTER (WHERE lag < 0) AS n_before_question,
       avg(lag) AS avg_lag_hours, max(lag) AS max_lag_hours
FROM l GROUP BY year
