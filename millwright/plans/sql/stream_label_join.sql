-- Decided reports made from an hour before to a week after their reading arrived.
SELECT report_id, reading_id, machine_id, ts,
       sensor_1, sensor_2, sensor_3, pressure_setting, temperature_setting,
       reports.failure_event_occurred, reported_at
FROM (SELECT DISTINCT * FROM label_reports WHERE failure_event_occurred IN (0, 1)) AS reports
JOIN ${known_readings} USING (reading_id)
WHERE reported_at BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 7 DAYS
