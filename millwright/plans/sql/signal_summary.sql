-- Each signal's distribution per class of label.
SELECT signal,
       CASE failure_event_occurred WHEN 1 THEN 'failing' WHEN 0 THEN 'sound' ELSE 'unlabelled' END
         AS label_class,
       count(value) AS known_values, count(*) - count(value) AS missing_values,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM ${signal_values}
GROUP BY signal, label_class
