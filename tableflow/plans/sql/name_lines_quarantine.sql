-- Name-file data lines that do not split into exactly six pieces.
WITH l AS (
    SELECT path, line_no, line,
           len(string_split(replace(regexp_replace(line, '\r$', ''), '"', ''), ',')) AS n_fields
    FROM name_lines WHERE line_no > 1
)
SELECT path, line_no, line, CAST(n_fields AS INTEGER) AS n_fields FROM l WHERE n_fields <> 6
