-- The history with 1% of each signal blanked.
SELECT * REPLACE (
  CASE WHEN ('0x' || md5('42:gap:sensor_1:' || reading_id)[:8])::BIGINT / 2 ** 32
       >= 0.01 THEN sensor_1 END AS sensor_1,
  CASE WHEN ('0x' || md5('42:gap:sensor_2:' || reading_id)[:8])::BIGINT / 2 ** 32
       >= 0.01 THEN sensor_2 END AS sensor_2,
  CASE WHEN ('0x' || md5('42:gap:sensor_3:' || reading_id)[:8])::BIGINT / 2 ** 32
       >= 0.01 THEN sensor_3 END AS sensor_3,
  CASE WHEN ('0x' || md5('42:gap:pressure_setting:' || reading_id)[:8])::BIGINT / 2 ** 32
       >= 0.01 THEN pressure_setting END AS pressure_setting,
  CASE WHEN ('0x' || md5('42:gap:temperature_setting:' || reading_id)[:8])::BIGINT / 2 ** 32
       >= 0.01 THEN temperature_setting END AS temperature_setting)
FROM sensor_readings
