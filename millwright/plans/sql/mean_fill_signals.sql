-- Each gap takes the signal's mean over the whole table.
SELECT reading_id, ts, machine_id,
       coalesce(sensor_1, avg(sensor_1) OVER ()) AS sensor_1,
       coalesce(sensor_2, avg(sensor_2) OVER ()) AS sensor_2,
       coalesce(sensor_3, avg(sensor_3) OVER ()) AS sensor_3,
       coalesce(pressure_setting, avg(pressure_setting) OVER ()) AS pressure_setting,
       coalesce(temperature_setting, avg(temperature_setting) OVER ()) AS temperature_setting,
       (sensor_1 IS NULL AND count(sensor_1) OVER () > 0)::INT +
       (sensor_2 IS NULL AND count(sensor_2) OVER () > 0)::INT +
       (sensor_3 IS NULL AND count(sensor_3) OVER () > 0)::INT +
       (pressure_setting IS NULL AND count(pressure_setting) OVER () > 0)::INT +
       (temperature_setting IS NULL AND count(temperature_setting) OVER () > 0)::INT AS mean_filled
FROM ${known_readings}
