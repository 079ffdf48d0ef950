-- Rows per America/Santiago calendar day of creation dates written YYYY-MM-DDTHH:MM:SSZ.
WITH k AS (
    SELECT CreationDate AS c, true AS q FROM questions
    UNION ALL
    SELECT CreationDate, false FROM answers
), t AS (
    SELECT q, strftime(timezone('America/Santiago', timezone('UTC', try_strptime(c, '%Y-%m-%dT%H:%M:%SZ'))), '%Y%m%d') AS day
    FROM k WHERE regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
)
SELECT day, count(*) FILTER (WHERE q) AS n_questions, count(*) FILTER (WHERE NOT q) AS n_answers
FROM t WHERE day IS NOT NULL GROUP BY day
