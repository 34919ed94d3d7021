-- Ride events in time order, START first on a tie, with 1-based positions.
SELECT ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id, ingest_time, row_number() OVER (ORDER BY event_time, is_start DESC, ride_id, ingest_time) AS pos
FROM taxi_rides
