-- Five or more consecutive readings in which a sensor has one value, or none.
WITH islands AS (
  SELECT *, place - row_number() OVER (PARTITION BY machine_id, signal, value ORDER BY place) AS run
  FROM ${series_values}
  WHERE signal LIKE 'sensor%'
)
SELECT signal, arg_min(reading_id, place) AS first_reading_id, machine_id,
       CASE WHEN value IS NULL THEN 'silent' ELSE 'stuck' END AS kind,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, value
FROM islands
GROUP BY machine_id, signal, value, run
HAVING count(*) >= 5
