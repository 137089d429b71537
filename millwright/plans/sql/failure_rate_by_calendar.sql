-- Failure rates over every subset of month, weekday and hour.
SELECT coalesce(m, -1)::INT AS month, coalesce(d, -1)::INT AS day_of_week,
       coalesce(h, -1)::INT AS hour_of_day,
       count(*) AS readings, sum(failure_event_occurred)::BIGINT AS failures,
       avg(failure_event_occurred) AS failure_rate, count(DISTINCT machine_id) AS machines
FROM (SELECT *, month(ts) AS m, isodow(ts) - 1 AS d, hour(ts) AS h FROM sensor_readings)
WHERE ts IS NOT NULL AND failure_event_occurred IN (0, 1)
GROUP BY CUBE (m, d, h)
HAVING count(*) > 0
