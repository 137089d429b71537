-- Each timed reading's signal values, with its place in the machine's series.
SELECT *, row_number() OVER (PARTITION BY machine_id, signal ORDER BY ts, reading_id) AS place
FROM ${signal_values}
WHERE machine_id IS NOT NULL AND ts IS NOT NULL
