-- Each version's confusion counts and their ratios.
SELECT model_version,
       count(*) FILTER (predicted = 1 AND label = 1) AS tp,
       count(*) FILTER (predicted = 1 AND label = 0) AS fp,
       count(*) FILTER (predicted = 0 AND label = 1) AS fn,
       count(*) FILTER (predicted = 0 AND label = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       avg(label) AS prevalence
FROM ${judged_scores}
GROUP BY model_version
