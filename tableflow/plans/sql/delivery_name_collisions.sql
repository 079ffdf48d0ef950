-- Target names chosen by two or more selected objects.
WITH s AS (
    SELECT name, string_split(name, '/')[2] AS t FROM bucket_objects
    WHERE starts_with(name, 'data') AND contains(string_split(name, '/')[2], '.csv')
)
SELECT t AS target_name, count(*) AS n_objects, min(name) AS first_name, max(name) AS last_name
FROM s GROUP BY t HAVING count(*) >= 2
