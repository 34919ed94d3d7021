-- Rides with a START and no fare at all.
SELECT ride_id, arg_max_null(event_time, ingest_time) AS start_time, arg_max_null(driver_id, ingest_time) AS driver_id
FROM taxi_rides WHERE is_start AND ride_id NOT IN (SELECT ride_id FROM taxi_fares)
GROUP BY ride_id
