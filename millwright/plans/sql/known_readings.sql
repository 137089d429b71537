-- The readings with every missing signal (null, NaN or infinite) as null.
SELECT reading_id, ts, machine_id,
       CASE WHEN isfinite(sensor_1) THEN sensor_1 END AS sensor_1,
       CASE WHEN isfinite(sensor_2) THEN sensor_2 END AS sensor_2,
       CASE WHEN isfinite(sensor_3) THEN sensor_3 END AS sensor_3,
       CASE WHEN isfinite(pressure_setting) THEN pressure_setting END AS pressure_setting,
       CASE WHEN isfinite(temperature_setting) THEN temperature_setting END AS temperature_setting,
       failure_event_occurred, received_at
FROM sensor_readings
