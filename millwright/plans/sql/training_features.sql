-- The labelled readings with complete features.
SELECT * FROM ${scorable_features} WHERE failure_event_occurred IN (0, 1)
