-- Each request with its account's latest activity row, however old, and that row's age in microseconds.
SELECT request_id, r.account_id, event_timestamp, h.* EXCLUDE (account_id),
       epoch_us(event_timestamp) - epoch_us(feature_timestamp) AS age
FROM $requests r
ASOF LEFT JOIN $activity_history h ON h.account_id = r.account_id AND event_timestamp >= feature_timestamp
