-- Fares whose total differs from 3 + minutes + tip + tolls by more than 0.01.
WITH latest AS (
  SELECT ride_id,
         arg_max_null(event_time, ingest_time) FILTER (WHERE is_start) AS s_time,
         arg_max_null(event_time, ingest_time) FILTER (WHERE NOT is_start) AS e_time,
         count(*) FILTER (WHERE is_start) AS n_s,
         count(*) FILTER (WHERE NOT is_start) AS n_e
  FROM taxi_rides GROUP BY ride_id
), fare AS (
  SELECT ride_id, arg_max_null(tip, ingest_time) AS tip, arg_max_null(tolls, ingest_time) AS tolls,
         arg_max_null(total_fare, ingest_time) AS total_fare, arg_max_null(driver_id, ingest_time) AS driver_id,
         arg_max_null(start_time, ingest_time) AS start_time, arg_max_null(payment_type, ingest_time) AS payment_type
  FROM taxi_fares GROUP BY ride_id
), x AS (
  SELECT ride_id, 3 + (epoch_us(e_time) - epoch_us(s_time)) / 60e6 + CAST(tip AS DOUBLE) + CAST(tolls AS DOUBLE) AS expected, total_fare AS recorded
  FROM latest JOIN fare USING (ride_id)
  WHERE n_s > 0 AND n_e > 0 AND tip IS NOT NULL AND tolls IS NOT NULL AND total_fare IS NOT NULL
)
SELECT ride_id, expected, recorded, CAST(recorded AS DOUBLE) - expected AS diff FROM x
WHERE abs(CAST(recorded AS DOUBLE) - expected) > 0.01
