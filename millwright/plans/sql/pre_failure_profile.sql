-- Each signal against its machine's sound mean, 1 to 10 readings before a failure.
WITH sound AS (
  SELECT *, avg(value) OVER (PARTITION BY machine_id, signal) AS normal
  FROM ${failure_horizon_labels} JOIN ${signal_values} USING (reading_id, machine_id)
  WHERE value IS NOT NULL
)
SELECT signal, readings_to_failure::INT AS steps_before, count(*) AS known_values,
       avg(value) AS mean_value, avg(value - normal) AS mean_shift
FROM sound
WHERE readings_to_failure <= 10
GROUP BY signal, readings_to_failure
