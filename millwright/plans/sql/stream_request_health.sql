-- Requests and their errors in the hour from every quarter of an hour.
WITH windowed AS (
  SELECT errors,
         unnest([time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(15 * k)
                 FOR k IN range(4)]) AS window_start
  FROM ${validate_requests} JOIN scoring_requests USING (request_id)
)
SELECT window_start, count(*) AS requests, count(errors) AS rejected,
       count(*) FILTER (errors = 'payload') AS bad_payload,
       count(*) FILTER (errors LIKE '%timestamp%') AS bad_timestamp,
       count(*) FILTER (errors LIKE '%machine_id%') AS bad_machine_id,
       count(*) FILTER (errors LIKE '%sensor%' OR errors LIKE '%setting%') AS bad_signal
FROM windowed
GROUP BY window_start
