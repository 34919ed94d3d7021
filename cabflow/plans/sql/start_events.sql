-- START events of the ride feed, repeats kept.
SELECT ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id, ingest_time
FROM taxi_rides WHERE is_start
