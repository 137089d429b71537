-- The wall-clock hour, weekday (Monday is 0) and month.
SELECT reading_id, ts, machine_id,
       hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month
FROM sensor_readings
