-- Ride events with all four coordinates usable.
SELECT ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id, ingest_time FROM taxi_rides WHERE start_lon IS NOT NULL AND NOT isnan(CAST(start_lon AS DOUBLE)) AND start_lat IS NOT NULL AND NOT isnan(CAST(start_lat AS DOUBLE)) AND end_lon IS NOT NULL AND NOT isnan(CAST(end_lon AS DOUBLE)) AND end_lat IS NOT NULL AND NOT isnan(CAST(end_lat AS DOUBLE))
