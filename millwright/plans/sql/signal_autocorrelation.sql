-- Each signal's correlation with its value 1 to 20 readings earlier, pooled over machines.
WITH known AS MATERIALIZED (
  SELECT machine_id, signal, place, value FROM ${series_values} WHERE value IS NOT NULL
), measured AS (
  SELECT a.signal, lag_steps, count(*) AS pairs,
         CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
              THEN corr(a.value, b.value) END AS correlation
  FROM (SELECT *, unnest(range(1, 21)) AS lag_steps FROM known) AS a
  JOIN known AS b
    ON b.machine_id = a.machine_id AND b.signal = a.signal AND b.place = a.place - lag_steps
  GROUP BY a.signal, lag_steps
), signals AS (
  SELECT unnest(['sensor_1', 'sensor_2', 'sensor_3', 'pressure_setting', 'temperature_setting'])
    AS signal
)
SELECT signal, lag_steps::INT AS lag_steps, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT signal, unnest(range(1, 21)) AS lag_steps FROM signals)
LEFT JOIN measured USING (signal, lag_steps)
