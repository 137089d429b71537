-- High scores of one version and machine that are at most 30 minutes apart, as one alert.
WITH marked AS (
  SELECT *, ts > lag(ts) OVER series + INTERVAL 30 MINUTES AS begins
  FROM (SELECT DISTINCT * FROM score_log WHERE isfinite(score) AND score > 0.5)
  WINDOW series AS (PARTITION BY model_version, machine_id ORDER BY ts, score_id)
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER series AS alert
  FROM marked
  WINDOW series AS (PARTITION BY model_version, machine_id ORDER BY ts, score_id)
)
SELECT model_version, machine_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS high_scores, max(score) AS peak_score
FROM numbered
GROUP BY model_version, machine_id, alert
