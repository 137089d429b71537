-- Gaps filled forward, then backward, then with the mean of the values filled so far.
WITH nearest AS (
  SELECT *,
         last_value(sensor_1 IGNORE NULLS) OVER earlier AS sensor_1_before,
         last_value(sensor_2 IGNORE NULLS) OVER earlier AS sensor_2_before,
         last_value(sensor_3 IGNORE NULLS) OVER earlier AS sensor_3_before,
         last_value(pressure_setting IGNORE NULLS) OVER earlier AS pressure_setting_before,
         last_value(temperature_setting IGNORE NULLS) OVER earlier AS temperature_setting_before,
         last_value(sensor_1 IGNORE NULLS) OVER later AS sensor_1_after,
         last_value(sensor_2 IGNORE NULLS) OVER later AS sensor_2_after,
         last_value(sensor_3 IGNORE NULLS) OVER later AS sensor_3_after,
         last_value(pressure_setting IGNORE NULLS) OVER later AS pressure_setting_after,
         last_value(temperature_setting IGNORE NULLS) OVER later AS temperature_setting_after
  FROM ${known_readings}
  WHERE machine_id IS NOT NULL
  WINDOW earlier AS (PARTITION BY machine_id ORDER BY ts NULLS LAST, reading_id),
         later AS (PARTITION BY machine_id ORDER BY ts DESC NULLS FIRST, reading_id DESC)
), carried AS (
  SELECT *,
         coalesce(sensor_1_before, sensor_1_after) AS sensor_1_own,
         coalesce(sensor_2_before, sensor_2_after) AS sensor_2_own,
         coalesce(sensor_3_before, sensor_3_after) AS sensor_3_own,
         coalesce(pressure_setting_before, pressure_setting_after) AS pressure_setting_own,
         coalesce(temperature_setting_before, temperature_setting_after) AS temperature_setting_own
  FROM nearest
)
SELECT reading_id, ts, machine_id,
       coalesce(sensor_1_own, avg(sensor_1_own) OVER ()) AS sensor_1,
       coalesce(sensor_2_own, avg(sensor_2_own) OVER ()) AS sensor_2,
       coalesce(sensor_3_own, avg(sensor_3_own) OVER ()) AS sensor_3,
       coalesce(pressure_setting_own, avg(pressure_setting_own) OVER ()) AS pressure_setting,
       coalesce(temperature_setting_own, avg(temperature_setting_own) OVER ()) AS temperature_setting,
       failure_event_occurred,
       (sensor_1 IS NULL AND sensor_1_before IS NOT NULL)::INT +
       (sensor_2 IS NULL AND sensor_2_before IS NOT NULL)::INT +
       (sensor_3 IS NULL AND sensor_3_before IS NOT NULL)::INT +
       (pressure_setting IS NULL AND pressure_setting_before IS NOT NULL)::INT +
       (temperature_setting IS NULL AND temperature_setting_before IS NOT NULL)::INT
         AS forward_filled,
       (sensor_1_before IS NULL AND sensor_1_after IS NOT NULL)::INT +
       (sensor_2_before IS NULL AND sensor_2_after IS NOT NULL)::INT +
       (sensor_3_before IS NULL AND sensor_3_after IS NOT NULL)::INT +
       (pressure_setting_before IS NULL AND pressure_setting_after IS NOT NULL)::INT +
       (temperature_setting_before IS NULL AND temperature_setting_after IS NOT NULL)::INT
         AS backward_filled,
       (sensor_1_own IS NULL AND count(sensor_1) OVER () > 0)::INT +
       (sensor_2_own IS NULL AND count(sensor_2) OVER () > 0)::INT +
       (sensor_3_own IS NULL AND count(sensor_3) OVER () > 0)::INT +
       (pressure_setting_own IS NULL AND count(pressure_setting) OVER () > 0)::INT +
       (temperature_setting_own IS NULL AND count(temperature_setting) OVER () > 0)::INT
         AS mean_filled
FROM carried
