-- The outcome of alerting at or above each of a version's scores.
WITH counts AS (
  SELECT DISTINCT model_version, score AS threshold,
         (sum(label) OVER at_or_above)::BIGINT AS tp, (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
         sum(label) OVER whole AS positives, sum(1 - label) OVER whole AS negatives
  FROM ${judged_scores}
  WINDOW at_or_above AS (PARTITION BY model_version ORDER BY score DESC),
         whole AS (PARTITION BY model_version)
)
SELECT model_version, threshold, tp, fp,
       tp / (tp + fp) AS "precision",
       coalesce(tp / nullif(positives, 0), 0) AS recall,
       coalesce(fp / nullif(negatives, 0), 0) AS false_positive_rate,
       2 * tp / (tp + fp + positives) AS f1,
       row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM counts
