-- Cabs driven by more than one driver, over each ride's latest START.
WITH s AS (
  SELECT ride_id, arg_max_null(taxi_id, ingest_time) AS taxi_id, arg_max_null(driver_id, ingest_time) AS driver_id
  FROM taxi_rides WHERE is_start GROUP BY ride_id
)
SELECT taxi_id, count(DISTINCT driver_id) AS drivers, count(*) AS rides
FROM s WHERE taxi_id IS NOT NULL GROUP BY taxi_id HAVING count(DISTINCT driver_id) >= 2
