-- The features of every filled reading that has them all, labelled or not.
SELECT * FROM (
  SELECT reading_id, ts, machine_id,
         sensor_1, sensor_2, sensor_3, pressure_setting, temperature_setting,
         hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
         avg(sensor_1) OVER frame AS sensor_1_roll_mean,
         stddev_samp(sensor_1) OVER frame AS sensor_1_roll_std,
         min(sensor_1) OVER frame AS sensor_1_roll_min,
         max(sensor_1) OVER frame AS sensor_1_roll_max,
         avg(sensor_2) OVER frame AS sensor_2_roll_mean,
         stddev_samp(sensor_2) OVER frame AS sensor_2_roll_std,
         min(sensor_2) OVER frame AS sensor_2_roll_min,
         max(sensor_2) OVER frame AS sensor_2_roll_max,
         avg(sensor_3) OVER frame AS sensor_3_roll_mean,
         stddev_samp(sensor_3) OVER frame AS sensor_3_roll_std,
         min(sensor_3) OVER frame AS sensor_3_roll_min,
         max(sensor_3) OVER frame AS sensor_3_roll_max,
         avg(pressure_setting) OVER frame AS pressure_setting_roll_mean,
         stddev_samp(pressure_setting) OVER frame AS pressure_setting_roll_std,
         min(pressure_setting) OVER frame AS pressure_setting_roll_min,
         max(pressure_setting) OVER frame AS pressure_setting_roll_max,
         avg(temperature_setting) OVER frame AS temperature_setting_roll_mean,
         stddev_samp(temperature_setting) OVER frame AS temperature_setting_roll_std,
         min(temperature_setting) OVER frame AS temperature_setting_roll_min,
         max(temperature_setting) OVER frame AS temperature_setting_roll_max,
         lag(sensor_1, 1) OVER series AS sensor_1_lag_1,
         lag(sensor_1, 3) OVER series AS sensor_1_lag_3,
         lag(sensor_1, 5) OVER series AS sensor_1_lag_5,
         lag(sensor_2, 1) OVER series AS sensor_2_lag_1,
         lag(sensor_2, 3) OVER series AS sensor_2_lag_3,
         lag(sensor_2, 5) OVER series AS sensor_2_lag_5,
         lag(sensor_3, 1) OVER series AS sensor_3_lag_1,
         lag(sensor_3, 3) OVER series AS sensor_3_lag_3,
         lag(sensor_3, 5) OVER series AS sensor_3_lag_5,
         lag(pressure_setting, 1) OVER series AS pressure_setting_lag_1,
         lag(pressure_setting, 3) OVER series AS pressure_setting_lag_3,
         lag(pressure_setting, 5) OVER series AS pressure_setting_lag_5,
         lag(temperature_setting, 1) OVER series AS temperature_setting_lag_1,
         lag(temperature_setting, 3) OVER series AS temperature_setting_lag_3,
         lag(temperature_setting, 5) OVER series AS temperature_setting_lag_5,
         failure_event_occurred
  FROM ${impute_readings}
  WINDOW series AS (PARTITION BY machine_id ORDER BY ts NULLS LAST, reading_id),
         frame AS (PARTITION BY machine_id ORDER BY ts NULLS LAST, reading_id ROWS 9 PRECEDING)
)
WHERE COLUMNS(* EXCLUDE (failure_event_occurred)) IS NOT NULL
