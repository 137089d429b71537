-- The labelled, timed readings of each machine, with their place in its series.
SELECT *, failure_event_occurred AS label,
       row_number() OVER (PARTITION BY machine_id ORDER BY ts, reading_id) AS place
FROM ${known_readings}
WHERE machine_id IS NOT NULL AND ts IS NOT NULL AND failure_event_occurred IN (0, 1)
