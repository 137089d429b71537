-- Per machine, the scores with real history against those without.
SELECT machine_id, count(*) AS readings,
       avg(probability_failure) AS mean_history_probability,
       avg(flat) AS mean_point_probability,
       avg(abs(probability_failure - flat)) AS mean_abs_difference,
       count(*) FILTER (probability_failure > 0.5 AND flat <= 0.5) AS alerts_lost,
       count(*) FILTER (probability_failure <= 0.5 AND flat > 0.5) AS alerts_gained
FROM ${score_reading_history} JOIN ${flat_history_scores} USING (reading_id)
GROUP BY machine_id
