-- Periods of equal score per answer, by the last readable update of every export.
WITH exported AS (
  SELECT AnswerId, ExportedAt, Score::DOUBLE + 0.0 AS score
  FROM score_updates
  WHERE AnswerId IN (SELECT Id FROM answers)
    AND regexp_matches(Score, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
  QUALIFY row_number() OVER (PARTITION BY AnswerId, ExportedAt ORDER BY UpdateId DESC) = 1
), periods AS (
  SELECT * FROM exported
  QUALIFY lag(score) OVER (PARTITION BY AnswerId ORDER BY ExportedAt) IS DISTINCT FROM score
)
SELECT AnswerId AS answer_id, score, ExportedAt AT TIME ZONE 'UTC' AS valid_from,
       lead(ExportedAt AT TIME ZONE 'UTC') OVER (PARTITION BY AnswerId ORDER BY ExportedAt) AS valid_to
FROM periods
