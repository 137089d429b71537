-- Runs of consecutive failing readings.
WITH islands AS (
  SELECT *, place - row_number() OVER (PARTITION BY machine_id, label ORDER BY place) AS run,
         lead(ts) OVER (PARTITION BY machine_id ORDER BY place) AS next_ts
  FROM ${labelled_series}
)
SELECT machine_id, row_number() OVER (PARTITION BY machine_id ORDER BY run) AS episode_no,
       arg_min(reading_id, place) AS first_reading_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS readings, arg_max_null(next_ts, place) AS recovered_ts
FROM islands
WHERE label = 1
GROUP BY machine_id, run
