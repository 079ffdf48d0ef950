-- Objects whose name starts with 'data', their target names and selection flags.
SELECT name, string_split(name, '/')[2] AS target_name,
       COALESCE(contains(string_split(name, '/')[2], '.csv'), false) AS selected, size
FROM bucket_objects WHERE starts_with(name, 'data')
