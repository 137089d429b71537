-- Each version's scores against the outcomes, in ten bins.
SELECT model_version, least(floor(score * 10), 9)::INT AS bin, count(*) AS row_count,
       avg(score) AS mean_score, avg(label) AS failure_rate, avg((score - label) ** 2) AS brier
FROM ${judged_scores}
GROUP BY model_version, bin
