-- Every request's errors, or the mean failure share of the leaves that it reaches.
SELECT request_id, errors, ts, machine_id,
       (probability_failure > 0.5)::INT AS prediction, probability_failure
FROM ${validate_requests}
LEFT JOIN (SELECT request_id, avg(failure_share) AS probability_failure
           FROM ${request_paths} WHERE is_leaf GROUP BY request_id) USING (request_id)
