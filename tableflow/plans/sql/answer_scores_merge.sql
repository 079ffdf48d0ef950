-- Answers with the score of their latest readable update.
WITH latest AS (
  SELECT AnswerId, Score AS newest
  FROM score_updates
  WHERE regexp_matches(Score, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
  QUALIFY row_number() OVER (PARTITION BY AnswerId ORDER BY ExportedAt DESC, UpdateId DESC) = 1
)
SELECT a.* REPLACE (coalesce(newest, Score) AS Score)
FROM answers a LEFT JOIN latest ON AnswerId = Id
