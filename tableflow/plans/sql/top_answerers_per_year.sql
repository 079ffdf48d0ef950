-- The ten owners with the most answer rows per creation-year text, ties by owner text.
WITH c AS (
    SELECT split_part(CreationDate, '-', 1) AS year, OwnerUserId AS user_id, count(*) AS n_answers,
           avg(CASE WHEN regexp_matches(Score, '[0-9]')
                     AND regexp_matches(Score, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                    THEN CAST(trim(Score) AS DOUBLE) END) AS avg_score
    FROM answers WHERE OwnerUserId IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_answers DESC, user_id) AS rank FROM c
)
SELECT year, CAST(rank AS INTEGER) AS rank, user_id, n_answers, avg_score FROM r WHERE rank <= 10
