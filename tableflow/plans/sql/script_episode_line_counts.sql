-- Spoken lines per (season, episode, speaker) over lines whose season and episode are integers.
WITH l AS (SELECT string_split(line, ',') AS p FROM script_lines),
f AS (
    SELECT CASE WHEN regexp_full_match(p[2], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(p[2]) AS INTEGER) END AS season,
           CASE WHEN regexp_full_match(p[3], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(p[3]) AS INTEGER) END AS episode,
           p[5] AS actor_name
    FROM l
)
SELECT season, episode, actor_name, count(*) AS n_lines
FROM f WHERE season IS NOT NULL AND episode IS NOT NULL GROUP BY ALL
