-- Every reading's position in machine order.
SELECT reading_id, ts, machine_id,
       row_number() OVER (ORDER BY machine_id NULLS LAST, ts NULLS LAST, reading_id) AS position
FROM sensor_readings
