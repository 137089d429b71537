-- Fifty equally wide bins between each signal's extremes.
WITH ranged AS (
  SELECT *, min(value) OVER (PARTITION BY signal) AS lo, max(value) OVER (PARTITION BY signal) AS hi
  FROM ${signal_values}
  WHERE value IS NOT NULL
)
SELECT signal,
       CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / (hi - lo) * 50), 49) END::INT AS bin,
       count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (failure_event_occurred IN (0, 1)) AS labelled,
       count(*) FILTER (failure_event_occurred = 1) AS failures,
       failures / nullif(labelled, 0) AS failure_rate
FROM ranged
GROUP BY signal, bin
