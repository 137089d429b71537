-- The data lines with their file's header, and with the markers for "no value" as null.
WITH lines AS (SELECT * FROM ${csv_fields})
SELECT line.file_id, line.line_no, header.fields AS names,
       [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN field END
        FOR field IN line.fields] AS fields,
       (len(line.fields) = len(header.fields)) IS TRUE AS well_formed,
       line.line_text = header.line_text AS repeats_header
FROM lines AS line LEFT JOIN lines AS header ON header.file_id = line.file_id AND header.line_no = 1
WHERE line.line_no != 1 AND line.line_text != ''
