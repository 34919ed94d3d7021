-- Every version of each ride's fare and the time it was in force.
WITH f AS (SELECT DISTINCT * FROM taxi_fares),
l AS (
  SELECT *, row(taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare) AS fare,
         lag(row(taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare)) OVER w AS before,
         row_number() OVER w AS place
  FROM f WINDOW w AS (PARTITION BY ride_id ORDER BY ingest_time)
)
SELECT ride_id, ingest_time AS valid_from,
       lead(ingest_time) OVER (PARTITION BY ride_id ORDER BY ingest_time) AS valid_to,
       taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare
FROM l WHERE place = 1 OR fare IS DISTINCT FROM before
