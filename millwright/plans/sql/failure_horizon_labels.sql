-- Each sound reading's distance to the next failing one.
WITH ahead AS (
  SELECT *, min(place) FILTER (label = 1) OVER later - place AS readings_to_failure,
         min(ts) FILTER (label = 1) OVER later AS next_failure_ts,
         count(*) OVER later - 1 AS remaining
  FROM ${labelled_series}
  WINDOW later AS (PARTITION BY machine_id ORDER BY place DESC)
)
SELECT reading_id, machine_id, ts, readings_to_failure, next_failure_ts,
       CASE WHEN readings_to_failure <= 6 THEN 1 WHEN remaining >= 6 THEN 0 END AS fails_soon
FROM ahead
WHERE label = 0
