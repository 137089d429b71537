-- Each numeric feature's mean and population deviation over the train rows.
SELECT feature,
       (list_position([
         'sensor_1', 'sensor_2', 'sensor_3', 'pressure_setting', 'temperature_setting',
         'hour_of_day', 'day_of_week', 'month', 'sensor_1_roll_mean', 'sensor_1_roll_std',
         'sensor_1_roll_min', 'sensor_1_roll_max', 'sensor_2_roll_mean', 'sensor_2_roll_std',
         'sensor_2_roll_min', 'sensor_2_roll_max', 'sensor_3_roll_mean', 'sensor_3_roll_std',
         'sensor_3_roll_min', 'sensor_3_roll_max', 'pressure_setting_roll_mean',
         'pressure_setting_roll_std', 'pressure_setting_roll_min', 'pressure_setting_roll_max',
         'temperature_setting_roll_mean', 'temperature_setting_roll_std',
         'temperature_setting_roll_min', 'temperature_setting_roll_max', 'sensor_1_lag_1',
         'sensor_1_lag_3', 'sensor_1_lag_5', 'sensor_2_lag_1', 'sensor_2_lag_3', 'sensor_2_lag_5',
         'sensor_3_lag_1', 'sensor_3_lag_3', 'sensor_3_lag_5', 'pressure_setting_lag_1',
         'pressure_setting_lag_3', 'pressure_setting_lag_5', 'temperature_setting_lag_1',
         'temperature_setting_lag_3', 'temperature_setting_lag_5'
       ], feature) - 1)::INT AS slot,
       avg(value) AS mean,
       -- The margin absorbs the noise in a rolling mean of equal values.
       CASE WHEN max(value) - min(value) < 1e-12 THEN 1 ELSE stddev_pop(value) END AS scale
FROM ${feature_values}
WHERE split = 'train'
GROUP BY feature
