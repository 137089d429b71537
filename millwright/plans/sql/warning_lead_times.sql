-- Each failure episode in the score log, and the alerts in the hour before it.
WITH marked AS (
  SELECT *, label IS DISTINCT FROM lag(label) OVER series AS begins
  FROM ${judged_scores}
  WINDOW series AS (PARTITION BY model_version, machine_id ORDER BY ts, score_id)
), entries AS (
  SELECT *, sum(begins::INT) OVER series AS run
  FROM marked
  WINDOW series AS (PARTITION BY model_version, machine_id ORDER BY ts, score_id)
), episodes AS (
  SELECT model_version, machine_id, run - 1 AS run, max(score_id) FILTER (begins) AS first_score_id,
         min(ts) AS start_ts, max(predicted) = 1 AS detected
  FROM entries WHERE label = 1 GROUP BY model_version, machine_id, run
)
SELECT first_score_id, episodes.model_version, episodes.machine_id, start_ts, detected,
       count(ts) AS warnings, (epoch_us(start_ts) - epoch_us(min(ts))) / 1e6 AS lead_seconds
FROM episodes LEFT JOIN entries
  ON entries.model_version = episodes.model_version AND entries.machine_id = episodes.machine_id
 AND entries.run = episodes.run AND predicted = 1 AND ts >= start_ts - INTERVAL 1 HOUR
GROUP BY first_score_id, episodes.model_version, episodes.machine_id, start_ts, detected
