-- Ride events whose own point (pick-up for START, drop-off for END) is in the box.
SELECT ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id, ingest_time FROM taxi_rides
WHERE CASE WHEN is_start THEN (NOT isnan(CAST(start_lon AS DOUBLE)) AND NOT isnan(CAST(start_lat AS DOUBLE)) AND CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0) ELSE (NOT isnan(CAST(end_lon AS DOUBLE)) AND NOT isnan(CAST(end_lat AS DOUBLE)) AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0) END
