-- Missing values per column, before and after filling.
WITH stages AS (
  SELECT false AS filled, * FROM ${known_readings}
  UNION ALL BY NAME
  SELECT true AS filled, * FROM ${impute_readings}
), counts AS (
  SELECT count(*) FILTER (NOT filled) AS rows_before, count(*) FILTER (filled) AS rows_after,
         [count(ts) FILTER (NOT filled),
          count(ts) FILTER (filled)] AS ts,
         [count(machine_id) FILTER (NOT filled),
          count(machine_id) FILTER (filled)] AS machine_id,
         [count(sensor_1) FILTER (NOT filled),
          count(sensor_1) FILTER (filled)] AS sensor_1,
         [count(sensor_2) FILTER (NOT filled),
          count(sensor_2) FILTER (filled)] AS sensor_2,
         [count(sensor_3) FILTER (NOT filled),
          count(sensor_3) FILTER (filled)] AS sensor_3,
         [count(pressure_setting) FILTER (NOT filled),
          count(pressure_setting) FILTER (filled)] AS pressure_setting,
         [count(temperature_setting) FILTER (NOT filled),
          count(temperature_setting) FILTER (filled)] AS temperature_setting,
         [count(failure_event_occurred) FILTER (NOT filled),
          count(failure_event_occurred) FILTER (filled)] AS failure_event_occurred
  FROM stages
)
SELECT column_name, rows_before, rows_before - present[1] AS missing_before,
       rows_after, rows_after - present[2] AS missing_after
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_before, rows_after))
      INTO NAME column_name VALUE present)
