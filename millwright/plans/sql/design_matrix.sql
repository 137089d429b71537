-- All rows, scaled and given a machine slot as fitted on the train rows.
WITH machines AS (
  SELECT machine_id, 42 + row_number() OVER (ORDER BY machine_id) AS machine_slot
  FROM (SELECT DISTINCT machine_id FROM ${features_by_time} WHERE split = 'train')
), scaled AS (
  SELECT reading_id, split, failure_event_occurred, machine_id, feature,
         (value - mean) / scale AS value
  FROM ${feature_values} JOIN ${scaler_statistics} USING (feature)
), wide AS (
  PIVOT scaled ON feature IN (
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
    'temperature_setting_lag_5'
  ) USING max(value)
)
SELECT wide.* EXCLUDE (machine_id), machine_slot, 43 + (SELECT count(*) FROM machines) AS width
FROM wide LEFT JOIN machines USING (machine_id)
