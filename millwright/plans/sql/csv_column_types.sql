-- The narrowest type that fits all present values of each CSV column.
WITH headers AS (
  SELECT column_name, count(*) AS files
  FROM (SELECT unnest(fields) AS column_name FROM ${csv_fields} WHERE line_no = 1)
  GROUP BY column_name
), cells AS (
  SELECT unnest(names) AS name, unnest(fields) AS text
  FROM ${csv_records}
  WHERE well_formed AND NOT repeats_header
), kinds AS (
  SELECT *,
         regexp_full_match(text, ' *[+-]?[0-9]+ *')
           AND try_cast(text AS BIGINT) IS NOT NULL AS is_integer,
         regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND isfinite(try_cast(text AS DOUBLE)) AS is_number,
         lower(text) IN ('true', 'false') AS is_flag
  FROM cells
)
SELECT column_name,
       CASE count(text) WHEN 0 THEN 'empty'
                        WHEN count(*) FILTER (is_integer) THEN 'bigint'
                        WHEN count(*) FILTER (is_number) THEN 'double'
                        WHEN count(*) FILTER (is_flag) THEN 'boolean'
                        ELSE 'string' END AS inferred_type,
       files,
       count(text) AS present_values,
       count(name) - count(text) AS missing_values,
       count(text) - count(*) FILTER (is_number) AS non_numeric_values
FROM headers LEFT JOIN kinds ON name = column_name
GROUP BY column_name, files
