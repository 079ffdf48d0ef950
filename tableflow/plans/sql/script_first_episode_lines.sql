-- Season 1 episode 1 lines of the first top-level script file whose name contains 'Rick'.
WITH f AS (
    SELECT min(path) AS path FROM script_lines WHERE NOT contains(path, '/') AND contains(path, 'Rick')
), l AS (
    SELECT string_split(s.line, ',') AS p FROM script_lines s JOIN f ON s.path = f.path
)
SELECT p[1] AS "index", p[2] AS season, p[3] AS episode, p[4] AS episode_name, p[5] AS actor_name, p[6] AS line
FROM l
WHERE regexp_full_match(p[2], '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(p[2]) AS INTEGER) = 1
  AND regexp_full_match(p[3], '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(p[3]) AS INTEGER) = 1
