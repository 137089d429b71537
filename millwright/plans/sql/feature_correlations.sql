-- The Pearson correlation of each two of the numeric features and the label.
WITH variables AS (
  SELECT unnest([
    'sensor_1', 'sensor_2', 'sensor_3', 'pressure_setting', 'temperature_setting', 'hour_of_day',
    'day_of_week', 'month', 'sensor_1_roll_mean', 'sensor_1_roll_std', 'sensor_1_roll_min',
    'sensor_1_roll_max', 'sensor_2_roll_mean', 'sensor_2_roll_std', 'sensor_2_roll_min',
    'sensor_2_roll_max', 'sensor_3_roll_mean', 'sensor_3_roll_std', 'sensor_3_roll_min',
    'sensor_3_roll_max', 'pressure_setting_roll_mean', 'pressure_setting_roll_std',
    'pressure_setting_roll_min', 'pressure_setting_roll_max', 'temperature_setting_roll_mean',
    'temperature_setting_roll_std', 'temperature_setting_roll_min',
    'temperature_setting_roll_max', 'sensor_1_lag_1', 'sensor_1_lag_3', 'sensor_1_lag_5',
    'sensor_2_lag_1', 'sensor_2_lag_3', 'sensor_2_lag_5', 'sensor_3_lag_1', 'sensor_3_lag_3',
    'sensor_3_lag_5', 'pressure_setting_lag_1', 'pressure_setting_lag_3',
    'pressure_setting_lag_5', 'temperature_setting_lag_1', 'temperature_setting_lag_3',
    'temperature_setting_lag_5', 'failure_event_occurred'
  ]) AS name
), cells AS MATERIALIZED (
  UNPIVOT (SELECT * EXCLUDE (ts, machine_id) FROM ${training_features})
  ON COLUMNS(* EXCLUDE (reading_id)) INTO NAME name VALUE value
), measured AS (
  SELECT a.name AS feature_a, b.name AS feature_b, corr(a.value, b.value) AS correlation
  FROM cells AS a JOIN cells AS b ON a.reading_id = b.reading_id AND a.name < b.name
  GROUP BY a.name, b.name
  -- The margin absorbs the noise in a rolling mean of equal values.
  HAVING max(a.value) - min(a.value) > 1e-12 AND max(b.value) - min(b.value) > 1e-12
)
SELECT a.name AS feature_a, b.name AS feature_b, correlation
FROM variables AS a
JOIN variables AS b ON a.name < b.name
LEFT JOIN measured ON feature_a = a.name AND feature_b = b.name
