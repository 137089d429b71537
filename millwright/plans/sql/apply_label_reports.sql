-- Each reading's label after its latest decided report.
WITH winners AS (
  SELECT reading_id, report_id, failure_event_occurred AS verdict
  FROM label_reports
  WHERE failure_event_occurred IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT reading_id, coalesce(verdict, stored.failure_event_occurred) AS failure_event_occurred,
       report_id,
       CASE WHEN verdict IS NULL THEN 'unreported'
            WHEN stored.failure_event_occurred = verdict THEN 'confirmed'
            WHEN stored.failure_event_occurred = 1 - verdict THEN 'corrected'
            ELSE 'filled' END AS outcome
FROM sensor_readings AS stored LEFT JOIN winners USING (reading_id)
