-- Ids in two or more rows of a table, with the number of distinct row versions.
WITH qv AS (
    SELECT Id, count(*) AS n FROM questions
    GROUP BY Id, OwnerUserId, CreationDate, ClosedDate, Score, Title, Body
), av AS (
    SELECT Id, count(*) AS n FROM answers
    GROUP BY Id, OwnerUserId, CreationDate, ParentId, Score, Body
)
SELECT 'questions' AS table_name, Id AS post_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions
FROM qv GROUP BY Id HAVING sum(n) >= 2
UNION ALL
SELECT 'answers', Id, sum(n)::BIGINT, count(*) FROM av GROUP BY Id HAVING sum(n) >= 2
