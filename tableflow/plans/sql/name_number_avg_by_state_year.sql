-- Mean name count per (state, year) over name records whose number reads as a decimal.
WITH l AS (
    SELECT string_split(replace(regexp_replace(line, '\r$', ''), '"', ''), ',') AS p
    FROM name_lines WHERE line_no > 1
), r AS (SELECT p[1] AS state, p[3] AS year, p[5] AS number FROM l)
SELECT state, year, avg(CAST(trim(number) AS DOUBLE)) AS avg_number, count(*) AS n_records
FROM r
WHERE regexp_matches(number, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
GROUP BY state, year
