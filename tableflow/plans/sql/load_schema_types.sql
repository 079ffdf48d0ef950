-- Declared load schema columns with their Spark types and nullability.
SELECT table_name, position, name AS column_name,
       CASE upper(trim(type))
           WHEN 'STRING' THEN 'string' WHEN 'INTEGER' THEN 'bigint' WHEN 'INT64' THEN 'bigint'
           WHEN 'FLOAT' THEN 'double' WHEN 'FLOAT64' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'BOOL' THEN 'boolean' WHEN 'NUMERIC' THEN 'decimal(38,9)' WHEN 'DATE' THEN 'date'
           WHEN 'TIMESTAMP' THEN 'timestamp' END AS column_type,
       upper(mode) <> 'REQUIRED' AS nullable
FROM schema_fields
