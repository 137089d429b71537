-- Each version's quality per machine and month.
WITH ranked AS (
  SELECT *, date_trunc('month', ts)::DATE AS month_start,
         rank() OVER (PARTITION BY model_version, machine_id, month_start ORDER BY score)
         + (count(*) OVER (PARTITION BY model_version, machine_id, month_start, score) - 1) / 2
           AS mid_rank
  FROM ${judged_scores}
)
SELECT model_version, machine_id, month_start, count(*) AS row_count,
       sum(label)::BIGINT AS failures, sum(predicted)::BIGINT AS alerts,
       coalesce(avg(label) FILTER (predicted = 1), 0) AS "precision",
       coalesce(avg(predicted) FILTER (label = 1), 0) AS recall,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
       / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM ranked
GROUP BY model_version, machine_id, month_start
