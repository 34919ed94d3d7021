-- Each driver's fare count and tip sum per hour over the latest fare of each ride.
WITH fare AS (
  SELECT ride_id, arg_max_null(tip, ingest_time) AS tip, arg_max_null(tolls, ingest_time) AS tolls,
         arg_max_null(total_fare, ingest_time) AS total_fare, arg_max_null(driver_id, ingest_time) AS driver_id,
         arg_max_null(start_time, ingest_time) AS start_time, arg_max_null(payment_type, ingest_time) AS payment_type
  FROM taxi_fares GROUP BY ride_id
)
SELECT driver_id, to_timestamp(floor(epoch_us(start_time) / 3600000000) * 3600) AS hour_start, count(*) AS fares, sum(CAST(tip AS DOUBLE)) AS total_tips
FROM fare GROUP BY 1, 2
