-- The sides of both hold-outs.
WITH divided AS (
  SELECT 'time' AS method, * FROM ${features_by_time}
  UNION ALL
  SELECT 'machine' AS method, * FROM ${features_by_machine}
), marked AS (
  SELECT *, bool_or(split = 'train') OVER (PARTITION BY method, machine_id) AS seen FROM divided
)
SELECT method, split, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(failure_event_occurred)::BIGINT AS failures, avg(failure_event_occurred) AS prevalence,
       count(DISTINCT machine_id) AS machines,
       count(DISTINCT machine_id) FILTER (NOT seen) AS unseen_machines
FROM marked
GROUP BY method, split
