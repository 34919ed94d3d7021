-- The latest-arriving fare of each ride.
SELECT ride_id, arg_max_null(taxi_id, ingest_time) AS taxi_id, arg_max_null(driver_id, ingest_time) AS driver_id,
       arg_max_null(start_time, ingest_time) AS start_time, arg_max_null(payment_type, ingest_time) AS payment_type,
       arg_max_null(tip, ingest_time) AS tip, arg_max_null(tolls, ingest_time) AS tolls,
       arg_max_null(total_fare, ingest_time) AS total_fare, max(ingest_time) AS ingest_time
FROM taxi_fares GROUP BY ride_id
