-- Counts and signal statistics per machine and hour.
SELECT machine_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
       count(*) FILTER (failure_event_occurred IN (0, 1)) AS labelled,
       count(*) FILTER (failure_event_occurred = 1) AS failures,
       avg(sensor_1) AS sensor_1_mean,
       min(sensor_1) AS sensor_1_min,
       max(sensor_1) AS sensor_1_max,
       avg(sensor_2) AS sensor_2_mean,
       min(sensor_2) AS sensor_2_min,
       max(sensor_2) AS sensor_2_max,
       avg(sensor_3) AS sensor_3_mean,
       min(sensor_3) AS sensor_3_min,
       max(sensor_3) AS sensor_3_max,
       avg(pressure_setting) AS pressure_setting_mean,
       min(pressure_setting) AS pressure_setting_min,
       max(pressure_setting) AS pressure_setting_max,
       avg(temperature_setting) AS temperature_setting_mean,
       min(temperature_setting) AS temperature_setting_min,
       max(temperature_setting) AS temperature_setting_max
FROM ${known_readings}
WHERE machine_id IS NOT NULL AND ts IS NOT NULL
GROUP BY machine_id, hour_start
