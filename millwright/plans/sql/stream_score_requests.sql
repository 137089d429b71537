-- The stream answers the valid requests as the batch job does.
SELECT * EXCLUDE (errors) FROM ${score_requests_saved_forest} WHERE errors IS NULL
