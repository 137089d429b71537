-- Each score log entry that has a score and an outcome, once.
SELECT DISTINCT *, failure_event_occurred AS label, (score > 0.5)::INT AS predicted
FROM score_log
WHERE isfinite(score) AND failure_event_occurred IN (0, 1)
