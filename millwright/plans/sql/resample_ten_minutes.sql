-- Each signal's last known value in the hour up to every ten-minute grid time.
WITH candidates AS (
  SELECT *, unnest([time_bucket(INTERVAL 10 MINUTES, ts) + to_minutes(10 * k) FOR k IN range(7)])
           AS grid_ts
  FROM ${known_readings}
  WHERE machine_id IS NOT NULL AND ts IS NOT NULL
)
SELECT machine_id, grid_ts, count(*) FILTER (ts > grid_ts - INTERVAL 10 MINUTES) AS new_readings,
       arg_max(sensor_1, (ts, reading_id)) AS sensor_1,
       arg_max(sensor_2, (ts, reading_id)) AS sensor_2,
       arg_max(sensor_3, (ts, reading_id)) AS sensor_3,
       arg_max(pressure_setting, (ts, reading_id)) AS pressure_setting,
       arg_max(temperature_setting, (ts, reading_id)) AS temperature_setting
FROM candidates
WHERE ts > grid_ts - INTERVAL 1 HOUR AND ts <= grid_ts
GROUP BY machine_id, grid_ts
