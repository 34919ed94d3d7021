-- Ride events that reached the feed more than ten minutes after they happened.
SELECT ride_id, is_start, event_time, ingest_time, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM taxi_rides WHERE ingest_time - event_time > INTERVAL 10 MINUTE
