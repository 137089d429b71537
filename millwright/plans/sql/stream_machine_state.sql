-- Each machine's latest reading, known values and failure.
SELECT machine_id, count(*) AS readings,
       arg_max(reading_id, (ts, reading_id)) AS last_reading_id, max(ts) AS last_ts,
       arg_max(sensor_1, (ts, reading_id)) AS sensor_1,
       arg_max(sensor_2, (ts, reading_id)) AS sensor_2,
       arg_max(sensor_3, (ts, reading_id)) AS sensor_3,
       arg_max(pressure_setting, (ts, reading_id)) AS pressure_setting,
       arg_max(temperature_setting, (ts, reading_id)) AS temperature_setting,
       max(ts) FILTER (failure_event_occurred = 1) AS last_failure_ts
FROM ${known_readings}
WHERE machine_id IS NOT NULL AND ts IS NOT NULL
GROUP BY machine_id
