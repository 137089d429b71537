-- The history with 0.5% of sensor_1 overwritten by values from 200 to 700.
SELECT * REPLACE (
  CASE WHEN ('0x' || md5('42:spike:sensor_1:' || reading_id)[:8])::BIGINT / 2 ** 32 < 0.005
       THEN 200 + 500 * (('0x' || md5('42:height:sensor_1:' || reading_id)[:8])::BIGINT / 2 ** 32)
       ELSE sensor_1 END AS sensor_1)
FROM sensor_readings
