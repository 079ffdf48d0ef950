-- Name records; in lines without six pieces the name ends where all fields look right, if only once.
WITH cut AS (
  SELECT path, line_no, string_split(replace(regexp_replace(line, '\r$', ''), '"', ''), ',') AS p
  FROM name_lines WHERE line_no > 1
), ends AS (
  SELECT *, list_filter(range(4, len(p)), lambda e:
      regexp_full_match(trim(p[1]), '[A-Za-z]{2}') AND regexp_full_match(trim(p[2]), '[MFmf]')
      AND regexp_full_match(trim(p[3]), '[0-9]{4}') AND (e > 4 OR trim(p[4]) <> '')
      AND regexp_full_match(trim(p[e + 1]), '[0-9]+')
      AND regexp_full_match(trim(coalesce(p[e + 2], '')), '[0-9]{2}/[0-9]{2}/[0-9]{4}')) AS fits
  FROM cut
), placed AS (
  SELECT *, CASE WHEN len(p) = 6 THEN 4 WHEN len(fits) = 1 THEN fits[1] END AS e FROM ends
)
SELECT path, line_no, p[1] AS state, p[2] AS gender, p[3] AS year, array_to_string(p[4:e], ',') AS name,
       p[e + 1] AS number, p[e + 2] AS created_date, len(p) <> 6 AS repaired
FROM placed WHERE e IS NOT NULL
