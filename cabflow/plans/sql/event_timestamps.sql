-- Ride events and fares with their event time in epoch milliseconds.
SELECT CASE WHEN is_start THEN 'START' ELSE 'END' END AS kind, ride_id, epoch_ms(event_time) AS time_ms FROM taxi_rides
UNION ALL
SELECT 'FARE', ride_id, epoch_ms(start_time) FROM taxi_fares
