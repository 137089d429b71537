-- One row per reading and signal; a missing value is null.
SELECT *
FROM ${known_readings}
UNPIVOT INCLUDE NULLS (
  value FOR signal IN (sensor_1, sensor_2, sensor_3, pressure_setting, temperature_setting)
)
