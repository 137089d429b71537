-- The first reading to arrive for each machine and time.
SELECT machine_id, ts, reading_id, received_at,
       sensor_1, sensor_2, sensor_3, pressure_setting, temperature_setting, failure_event_occurred
FROM ${known_readings}
WHERE machine_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id, ts ORDER BY received_at, reading_id) = 1
