-- Each signal's statistics over the hour up to every reading.
SELECT reading_id, machine_id, ts, count(*) OVER past_hour AS window_readings,
       avg(sensor_1) OVER past_hour AS sensor_1_hour_mean,
       stddev_samp(sensor_1) OVER past_hour AS sensor_1_hour_std,
       min(sensor_1) OVER past_hour AS sensor_1_hour_min,
       max(sensor_1) OVER past_hour AS sensor_1_hour_max,
       avg(sensor_2) OVER past_hour AS sensor_2_hour_mean,
       stddev_samp(sensor_2) OVER past_hour AS sensor_2_hour_std,
       min(sensor_2) OVER past_hour AS sensor_2_hour_min,
       max(sensor_2) OVER past_hour AS sensor_2_hour_max,
       avg(sensor_3) OVER past_hour AS sensor_3_hour_mean,
       stddev_samp(sensor_3) OVER past_hour AS sensor_3_hour_std,
       min(sensor_3) OVER past_hour AS sensor_3_hour_min,
       max(sensor_3) OVER past_hour AS sensor_3_hour_max,
       avg(pressure_setting) OVER past_hour AS pressure_setting_hour_mean,
       stddev_samp(pressure_setting) OVER past_hour AS pressure_setting_hour_std,
       min(pressure_setting) OVER past_hour AS pressure_setting_hour_min,
       max(pressure_setting) OVER past_hour AS pressure_setting_hour_max,
       avg(temperature_setting) OVER past_hour AS temperature_setting_hour_mean,
       stddev_samp(temperature_setting) OVER past_hour AS temperature_setting_hour_std,
       min(temperature_setting) OVER past_hour AS temperature_setting_hour_min,
       max(temperature_setting) OVER past_hour AS temperature_setting_hour_max
FROM ${known_readings}
WHERE machine_id IS NOT NULL AND ts IS NOT NULL
WINDOW past_hour AS (PARTITION BY machine_id ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
