-- The population stability index of each day's requests over the history's deciles.
WITH baseline AS (
  SELECT signal, value FROM ${signal_values} WHERE value IS NOT NULL
), deciles AS (
  SELECT signal, baseline_mean, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
  FROM (SELECT signal, avg(value) AS baseline_mean, list(value ORDER BY value) AS sorted
        FROM baseline GROUP BY signal)
), asked AS (
  SELECT received_at::DATE AS request_date, signal, value
  FROM (SELECT * FROM ${validate_requests} JOIN scoring_requests USING (request_id))
  UNPIVOT (value FOR signal IN (sensor_1, sensor_2, sensor_3, pressure_setting, temperature_setting))
), binned AS (
  SELECT request_date, signal, count(*) AS total, avg(value) AS mean,
         histogram(len([cut FOR cut IN cuts IF cut < value])) AS counts
  FROM (FROM asked UNION ALL BY NAME FROM baseline) JOIN deciles USING (signal)
  GROUP BY request_date, signal
), shares AS (
  SELECT *, (coalesce(counts[bin], 0) + 0.5::DOUBLE) / (total + 5) AS share
  FROM (SELECT *, unnest(range(10)) AS bin FROM binned)
)
SELECT q.request_date, signal, q.total AS requests, q.mean AS request_mean, baseline_mean,
       sum((q.share - p.share) * ln(q.share / p.share)) AS psi
FROM shares AS q JOIN shares AS p USING (signal, bin) JOIN deciles USING (signal)
WHERE q.request_date IS NOT NULL AND p.request_date IS NULL
GROUP BY ALL
