-- The training table of the plant with other columns.
WITH known AS (
  SELECT * REPLACE (
         CASE WHEN isfinite(sensor_1) THEN sensor_1 END AS sensor_1,
         CASE WHEN isfinite(sensor_2) THEN sensor_2 END AS sensor_2,
         CASE WHEN isfinite(pressure_setting) THEN pressure_setting END AS pressure_setting,
         CASE WHEN isfinite(temperature_setting) THEN temperature_setting END AS temperature_setting,
         CASE WHEN isfinite(oil_level) THEN oil_level END AS oil_level,
         spindle_rpm::DOUBLE AS spindle_rpm)
  FROM extended_readings
), nearest AS (
  SELECT *,
         last_value(sensor_1 IGNORE NULLS) OVER earlier AS sensor_1_before,
         last_value(sensor_2 IGNORE NULLS) OVER earlier AS sensor_2_before,
         last_value(pressure_setting IGNORE NULLS) OVER earlier AS pressure_setting_before,
         last_value(temperature_setting IGNORE NULLS) OVER earlier AS temperature_setting_before,
         last_value(oil_level IGNORE NULLS) OVER earlier AS oil_level_before,
         last_value(spindle_rpm IGNORE NULLS) OVER earlier AS spindle_rpm_before,
         last_value(sensor_1 IGNORE NULLS) OVER later AS sensor_1_after,
         last_value(sensor_2 IGNORE NULLS) OVER later AS sensor_2_after,
         last_value(pressure_setting IGNORE NULLS) OVER later AS pressure_setting_after,
         last_value(temperature_setting IGNORE NULLS) OVER later AS temperature_setting_after,
         last_value(oil_level IGNORE NULLS) OVER later AS oil_level_after,
         last_value(spindle_rpm IGNORE NULLS) OVER later AS spindle_rpm_after
  FROM known
  WHERE machine_id IS NOT NULL
  WINDOW earlier AS (PARTITION BY machine_id ORDER BY ts NULLS LAST, record_id),
         later AS (PARTITION BY machine_id ORDER BY ts DESC NULLS FIRST, record_id DESC)
), carried AS (
  SELECT *,
         coalesce(sensor_1_before, sensor_1_after) AS sensor_1_own,
         coalesce(sensor_2_before, sensor_2_after) AS sensor_2_own,
         coalesce(pressure_setting_before, pressure_setting_after) AS pressure_setting_own,
         coalesce(temperature_setting_before, temperature_setting_after) AS temperature_setting_own,
         coalesce(oil_level_before, oil_level_after) AS oil_level_own,
         coalesce(spindle_rpm_before, spindle_rpm_after) AS spindle_rpm_own
  FROM nearest
), filled AS (
  SELECT record_id, ts, machine_id,
         coalesce(sensor_1_own, avg(sensor_1_own) OVER ()) AS sensor_1,
         coalesce(sensor_2_own, avg(sensor_2_own) OVER ()) AS sensor_2,
         coalesce(pressure_setting_own, avg(pressure_setting_own) OVER ()) AS pressure_setting,
         coalesce(temperature_setting_own, avg(temperature_setting_own) OVER ()) AS temperature_setting,
         coalesce(oil_level_own, avg(oil_level_own) OVER ()) AS oil_level,
         coalesce(spindle_rpm_own, avg(spindle_rpm_own) OVER ()) AS spindle_rpm,
         shift_name, product_code, manual_mode, failure_event_occurred
  FROM carried
), features AS (
  SELECT * EXCLUDE (failure_event_occurred),
         hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
         avg(sensor_1) OVER frame AS sensor_1_roll_mean,
         stddev_samp(sensor_1) OVER frame AS sensor_1_roll_std,
         min(sensor_1) OVER frame AS sensor_1_roll_min,
         max(sensor_1) OVER frame AS sensor_1_roll_max,
         avg(sensor_2) OVER frame AS sensor_2_roll_mean,
         stddev_samp(sensor_2) OVER frame AS sensor_2_roll_std,
         min(sensor_2) OVER frame AS sensor_2_roll_min,
         max(sensor_2) OVER frame AS sensor_2_roll_max,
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
         lag(pressure_setting, 1) OVER series AS pressure_setting_lag_1,
         lag(pressure_setting, 3) OVER series AS pressure_setting_lag_3,
         lag(pressure_setting, 5) OVER series AS pressure_setting_lag_5,
         lag(temperature_setting, 1) OVER series AS temperature_setting_lag_1,
         lag(temperature_setting, 3) OVER series AS temperature_setting_lag_3,
         lag(temperature_setting, 5) OVER series AS temperature_setting_lag_5,
         failure_event_occurred
  FROM filled
  WINDOW series AS (PARTITION BY machine_id ORDER BY ts NULLS LAST, record_id),
         frame AS (PARTITION BY machine_id ORDER BY ts NULLS LAST, record_id ROWS 9 PRECEDING)
)
SELECT *
FROM features
WHERE ts IS NOT NULL AND failure_event_occurred IN (0, 1) AND COLUMNS('_roll_|_lag_') IS NOT NULL
