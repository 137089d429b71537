-- More than an hour between two arrivals of a machine, or since its last one.
SELECT machine_id, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY machine_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT machine_id, received_at FROM sensor_readings WHERE machine_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM sensor_readings))
        > silent_since + INTERVAL 1 HOUR
