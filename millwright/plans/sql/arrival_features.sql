-- The model's inputs for each on-time arrival that has all its lags.
SELECT history.* EXCLUDE (late),
       sensor_1, sensor_2, sensor_3, pressure_setting, temperature_setting,
       hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month
FROM ${stream_history_features} AS history JOIN sensor_readings USING (reading_id, ts)
WHERE sensor_1_lag_5 IS NOT NULL
