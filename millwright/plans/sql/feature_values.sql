-- One row per training row and numeric feature.
UNPIVOT ${features_by_time}
ON COLUMNS(* EXCLUDE (reading_id, ts, machine_id, failure_event_occurred, position, split))
INTO NAME feature VALUE value
