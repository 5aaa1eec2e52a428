-- The feature requests with their time as a zoneless UTC timestamp.
SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp) FROM feature_requests
