-- Each gap takes the machine's next known value after it.
SELECT reading_id, ts, machine_id,
       last_value(sensor_1 IGNORE NULLS) OVER series AS sensor_1,
       last_value(sensor_2 IGNORE NULLS) OVER series AS sensor_2,
       last_value(sensor_3 IGNORE NULLS) OVER series AS sensor_3,
       last_value(pressure_setting IGNORE NULLS) OVER series AS pressure_setting,
       last_value(temperature_setting IGNORE NULLS) OVER series AS temperature_setting
FROM ${known_readings}
WHERE machine_id IS NOT NULL
WINDOW series AS (PARTITION BY machine_id ORDER BY ts DESC NULLS FIRST, reading_id DESC)
