-- Each two versions on the cases that both scored.
WITH latest AS (
  SELECT * FROM ${judged_scores}
  QUALIFY row_number() OVER (PARTITION BY model_version, case_id ORDER BY score_id DESC) = 1
), shared AS (
  SELECT a.model_version AS version_a, b.model_version AS version_b,
         a.label AS label_a, a.label = a.predicted AS right_a,
         b.label AS label_b, b.label = b.predicted AS right_b,
         rank() OVER (PARTITION BY version_a, version_b ORDER BY a.score)
         + (count(*) OVER (PARTITION BY version_a, version_b, a.score) - 1) / 2 AS rank_a,
         rank() OVER (PARTITION BY version_a, version_b ORDER BY b.score)
         + (count(*) OVER (PARTITION BY version_a, version_b, b.score) - 1) / 2 AS rank_b
  FROM latest AS a JOIN latest AS b ON a.case_id = b.case_id AND a.model_version < b.model_version
)
SELECT version_a, version_b, count(*) AS cases,
       count(*) FILTER (right_a AND right_b) AS both_right,
       count(*) FILTER (right_a AND NOT right_b) AS only_a_right,
       count(*) FILTER (right_b AND NOT right_a) AS only_b_right,
       count(*) FILTER (NOT right_a AND NOT right_b) AS both_wrong,
       (sum(rank_a * label_a) - sum(label_a) * (sum(label_a) + 1) / 2)
       / nullif(sum(label_a) * sum(1 - label_a), 0) AS auc_a,
       (sum(rank_b * label_b) - sum(label_b) * (sum(label_b) + 1) / 2)
       / nullif(sum(label_b) * sum(1 - label_b), 0) AS auc_b
FROM shared
GROUP BY version_a, version_b
