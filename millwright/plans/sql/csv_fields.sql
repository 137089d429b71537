-- The unquoted fields of every CSV line; null if a double quote is left open.
SELECT file_id, line_no, line_text,
       CASE WHEN (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 0
            THEN [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)]
       END AS fields
FROM sensor_csv_lines
