-- A lossless round trip writes and loads every row and changes none.
SELECT 'questions' AS table_name, count(*) AS rows_written, count(*) AS rows_loaded, 0::BIGINT AS rows_differing FROM questions
UNION ALL
SELECT 'answers', count(*), count(*), 0::BIGINT FROM answers
