-- Each valid request with the last nine complete readings of its machine before it.
WITH requests AS (
  SELECT * FROM ${validate_requests} WHERE errors IS NULL
), stored AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY ts, reading_id) AS place
  FROM ${complete_readings}
  WHERE ts IS NOT NULL
), wanted AS (
  SELECT request_id, requests.ts, requests.machine_id, newest, unnest(range(1, 10)) AS age
  FROM requests
  ASOF JOIN (SELECT machine_id, ts, max(place) AS newest FROM stored GROUP BY ALL) AS instants
    ON instants.machine_id = requests.machine_id AND instants.ts < requests.ts
), frames AS (
  SELECT *, 0 AS age FROM requests
  UNION ALL BY NAME
  SELECT wanted.*, stored.* EXCLUDE (ts, machine_id)
  FROM wanted JOIN stored ON stored.machine_id = wanted.machine_id AND place = newest + 1 - age
)
SELECT request_id, ts, machine_id, max(age)::INT AS history_rows,
       max(sensor_1) FILTER (age = 0) AS sensor_1,
       max(sensor_2) FILTER (age = 0) AS sensor_2,
       max(sensor_3) FILTER (age = 0) AS sensor_3,
       max(pressure_setting) FILTER (age = 0) AS pressure_setting,
       max(temperature_setting) FILTER (age = 0) AS temperature_setting,
       avg(sensor_1) AS sensor_1_roll_mean,
       stddev_samp(sensor_1) AS sensor_1_roll_std,
       min(sensor_1) AS sensor_1_roll_min,
       max(sensor_1) AS sensor_1_roll_max,
       avg(sensor_2) AS sensor_2_roll_mean,
       stddev_samp(sensor_2) AS sensor_2_roll_std,
       min(sensor_2) AS sensor_2_roll_min,
       max(sensor_2) AS sensor_2_roll_max,
       avg(sensor_3) AS sensor_3_roll_mean,
       stddev_samp(sensor_3) AS sensor_3_roll_std,
       min(sensor_3) AS sensor_3_roll_min,
       max(sensor_3) AS sensor_3_roll_max,
       avg(pressure_setting) AS pressure_setting_roll_mean,
       stddev_samp(pressure_setting) AS pressure_setting_roll_std,
       min(pressure_setting) AS pressure_setting_roll_min,
       max(pressure_setting) AS pressure_setting_roll_max,
       avg(temperature_setting) AS temperature_setting_roll_mean,
       stddev_samp(temperature_setting) AS temperature_setting_roll_std,
       min(temperature_setting) AS temperature_setting_roll_min,
       max(temperature_setting) AS temperature_setting_roll_max,
       max(sensor_1) FILTER (age = 1) AS sensor_1_lag_1,
       max(sensor_1) FILTER (age = 3) AS sensor_1_lag_3,
       max(sensor_1) FILTER (age = 5) AS sensor_1_lag_5,
       max(sensor_2) FILTER (age = 1) AS sensor_2_lag_1,
       max(sensor_2) FILTER (age = 3) AS sensor_2_lag_3,
       max(sensor_2) FILTER (age = 5) AS sensor_2_lag_5,
       max(sensor_3) FILTER (age = 1) AS sensor_3_lag_1,
       max(sensor_3) FILTER (age = 3) AS sensor_3_lag_3,
       max(sensor_3) FILTER (age = 5) AS sensor_3_lag_5,
       max(pressure_setting) FILTER (age = 1) AS pressure_setting_lag_1,
       max(pressure_setting) FILTER (age = 3) AS pressure_setting_lag_3,
       max(pressure_setting) FILTER (age = 5) AS pressure_setting_lag_5,
       max(temperature_setting) FILTER (age = 1) AS temperature_setting_lag_1,
       max(temperature_setting) FILTER (age = 3) AS temperature_setting_lag_3,
       max(temperature_setting) FILTER (age = 5) AS temperature_setting_lag_5
FROM frames
GROUP BY request_id, ts, machine_id
