-- The readings of a known machine in which no signal is missing.
SELECT *
FROM sensor_readings
WHERE machine_id IS NOT NULL
  AND isfinite(sensor_1)
  AND isfinite(sensor_2)
  AND isfinite(sensor_3)
  AND isfinite(pressure_setting)
  AND isfinite(temperature_setting)
