-- One receipt per remote file: the last selected object, in name order, of each target name.
WITH s AS (
    SELECT name, string_split(name, '/')[2] AS target_name, octet_length(content) AS size
    FROM bucket_objects
    WHERE starts_with(name, 'data') AND contains(string_split(name, '/')[2], '.csv')
)
SELECT target_name, arg_max(name, name) AS source_name, arg_max(size, name) AS size
FROM s GROUP BY target_name
