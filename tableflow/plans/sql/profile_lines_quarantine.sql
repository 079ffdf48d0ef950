-- Person lines that do not split into exactly five pieces.
WITH l AS (
    SELECT path, line_no, line, len(string_split(regexp_replace(line, '\r$', ''), ',')) AS n_fields
    FROM profile_lines
)
SELECT path, line_no, line, CAST(n_fields AS INTEGER) AS n_fields FROM l WHERE n_fields <> 5
