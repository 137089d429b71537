-- The model's inputs from each valid request alone.
SELECT request_id, machine_id, sensor_1, sensor_2, sensor_3, pressure_setting, temperature_setting,
       hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
       sensor_1 AS sensor_1_roll_mean,
       0::DOUBLE AS sensor_1_roll_std,
       sensor_1 AS sensor_1_roll_min,
       sensor_1 AS sensor_1_roll_max,
       sensor_2 AS sensor_2_roll_mean,
       0::DOUBLE AS sensor_2_roll_std,
       sensor_2 AS sensor_2_roll_min,
       sensor_2 AS sensor_2_roll_max,
       sensor_3 AS sensor_3_roll_mean,
       0::DOUBLE AS sensor_3_roll_std,
       sensor_3 AS sensor_3_roll_min,
       sensor_3 AS sensor_3_roll_max,
       pressure_setting AS pressure_setting_roll_mean,
       0::DOUBLE AS pressure_setting_roll_std,
       pressure_setting AS pressure_setting_roll_min,
       pressure_setting AS pressure_setting_roll_max,
       temperature_setting AS temperature_setting_roll_mean,
       0::DOUBLE AS temperature_setting_roll_std,
       temperature_setting AS temperature_setting_roll_min,
       temperature_setting AS temperature_setting_roll_max,
       sensor_1 AS sensor_1_lag_1,
       sensor_1 AS sensor_1_lag_3,
       sensor_1 AS sensor_1_lag_5,
       sensor_2 AS sensor_2_lag_1,
       sensor_2 AS sensor_2_lag_3,
       sensor_2 AS sensor_2_lag_5,
       sensor_3 AS sensor_3_lag_1,
       sensor_3 AS sensor_3_lag_3,
       sensor_3 AS sensor_3_lag_5,
       pressure_setting AS pressure_setting_lag_1,
       pressure_setting AS pressure_setting_lag_3,
       pressure_setting AS pressure_setting_lag_5,
       temperature_setting AS temperature_setting_lag_1,
       temperature_setting AS temperature_setting_lag_3,
       temperature_setting AS temperature_setting_lag_5
FROM ${validate_requests}
WHERE errors IS NULL
