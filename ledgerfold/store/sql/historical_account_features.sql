-- Each request with the account activity that was live at its time.
SELECT r.request_id, r.account_id, r.event_timestamp, feature_timestamp, COLUMNS('_30d')
FROM $requests r
LEFT JOIN $latest_activity h ON h.request_id = r.request_id AND age <= 720 * 3600000000
