-- Every reading's position in time order.
SELECT reading_id, ts, machine_id,
       row_number() OVER (ORDER BY ts NULLS LAST, machine_id NULLS LAST, reading_id) AS position
FROM sensor_readings
