-- Every CSV data line: its typed reading, or the first reason for rejecting it.
WITH bound AS (
  SELECT file_id, line_no, well_formed,
         fields[list_position(names, 'timestamp')] AS time_text,
         fields[list_position(names, 'machine_id')] AS machine_id,
         ['sensor_1', 'sensor_2', 'sensor_3', 'pressure_setting', 'temperature_setting',
          'failure_event_occurred'] AS number_names,
         [fields[list_position(names, name)] FOR name IN number_names] AS texts
  FROM ${csv_records}
), typed AS (
  SELECT *,
         CASE WHEN time_text NOT LIKE '0000%' THEN try_cast(regexp_extract(time_text,
           '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
           1) AS TIMESTAMP) END AS ts,
         [CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
          FOR text IN texts] AS numbers
  FROM bound
), judged AS (
  SELECT *,
         CASE WHEN NOT well_formed THEN 'field_count'
              WHEN time_text IS NOT NULL AND ts IS NULL THEN 'timestamp'
              ELSE [number_names[i] FOR i IN range(1, 7) IF texts[i] IS NOT NULL
                    AND (numbers[i] IS NULL OR (i = 6 AND numbers[i] NOT IN (0, 1)))][1]
         END AS reject_reason
  FROM typed
), accepted AS (
  SELECT file_id, line_no, ts, machine_id,
         numbers[1] AS sensor_1,
         numbers[2] AS sensor_2,
         numbers[3] AS sensor_3,
         numbers[4] AS pressure_setting,
         numbers[5] AS temperature_setting,
         numbers[6]::INT AS failure_event_occurred
  FROM judged
  WHERE reject_reason IS NULL
)
SELECT file_id, line_no, reject_reason, accepted.* EXCLUDE (file_id, line_no)
FROM judged LEFT JOIN accepted USING (file_id, line_no)
