-- Weights under which each class of the train rows has the same total.
SELECT reading_id, failure_event_occurred,
       count(*) OVER () / (count(DISTINCT failure_event_occurred) OVER ()
                           * count(*) OVER (PARTITION BY failure_event_occurred)) AS weight
FROM ${features_by_time}
WHERE split = 'train'
