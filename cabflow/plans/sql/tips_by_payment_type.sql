-- Fare count, tip sum and mean tip per normalised payment type.
WITH fare AS (
  SELECT ride_id, arg_max_null(tip, ingest_time) AS tip, arg_max_null(tolls, ingest_time) AS tolls,
         arg_max_null(total_fare, ingest_time) AS total_fare, arg_max_null(driver_id, ingest_time) AS driver_id,
         arg_max_null(start_time, ingest_time) AS start_time, arg_max_null(payment_type, ingest_time) AS payment_type
  FROM taxi_fares GROUP BY ride_id
)
SELECT upper(trim(payment_type, ' ')) AS payment_type, count(*) AS fares,
       sum(CAST(tip AS DOUBLE)) AS total_tips, avg(CAST(tip AS DOUBLE)) AS avg_tip
FROM fare GROUP BY 1
