-- One reading per machine and time: the last delivered line, or else the last one received.
WITH candidates AS (
  SELECT * FROM ${known_readings}
  UNION ALL BY NAME
  SELECT * FROM ${ingest_csv_readings}
)
SELECT machine_id, ts, sensor_1, sensor_2, sensor_3, pressure_setting, temperature_setting,
       CASE WHEN failure_event_occurred IN (0, 1) THEN failure_event_occurred END
         AS failure_event_occurred,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(reading_id) OVER (PARTITION BY machine_id, ts) > 0 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM candidates
WHERE machine_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY machine_id, ts
  ORDER BY file_id DESC NULLS LAST, line_no DESC, received_at DESC, reading_id DESC) = 1
