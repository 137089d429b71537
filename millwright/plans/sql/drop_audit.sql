-- Each reading under the first reason why it is not in the training table.
WITH causes AS (
  SELECT CASE WHEN machine_id IS NULL THEN 'no_machine'
              WHEN ts IS NULL THEN 'no_time'
              WHEN (failure_event_occurred IN (0, 1)) IS NOT TRUE THEN 'unlabelled'
              WHEN reading_id NOT IN (SELECT reading_id FROM ${training_features}) THEN 'incomplete'
         END AS cause
  FROM sensor_readings
)
SELECT count(*) AS rows_read,
       count(*) FILTER (cause = 'no_machine') AS no_machine,
       count(*) FILTER (cause = 'no_time') AS no_time,
       count(*) FILTER (cause = 'unlabelled') AS unlabelled,
       count(*) FILTER (cause = 'incomplete') AS incomplete,
       count(*) FILTER (cause IS NULL) AS rows_kept
FROM causes
