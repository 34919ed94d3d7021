-- Complete trips as a START and an END event, both carrying the START's fields.
WITH latest AS (
  SELECT ride_id,
         arg_max_null(event_time, ingest_time) FILTER (WHERE is_start) AS s_time,
         arg_max_null(event_time, ingest_time) FILTER (WHERE NOT is_start) AS e_time,
         count(*) FILTER (WHERE is_start) AS n_s,
         count(*) FILTER (WHERE NOT is_start) AS n_e,
         arg_max_null(start_lon, ingest_time) FILTER (WHERE is_start) AS s_start_lon,
         arg_max_null(start_lat, ingest_time) FILTER (WHERE is_start) AS s_start_lat,
         arg_max_null(end_lon, ingest_time) FILTER (WHERE is_start) AS s_end_lon,
         arg_max_null(end_lat, ingest_time) FILTER (WHERE is_start) AS s_end_lat,
         arg_max_null(passenger_cnt, ingest_time) FILTER (WHERE is_start) AS s_passenger_cnt,
         arg_max_null(taxi_id, ingest_time) FILTER (WHERE is_start) AS s_taxi_id,
         arg_max_null(driver_id, ingest_time) FILTER (WHERE is_start) AS s_driver_id,
         arg_max_null(start_lon, ingest_time) FILTER (WHERE NOT is_start) AS e_start_lon,
         arg_max_null(start_lat, ingest_time) FILTER (WHERE NOT is_start) AS e_start_lat,
         arg_max_null(end_lon, ingest_time) FILTER (WHERE NOT is_start) AS e_end_lon,
         arg_max_null(end_lat, ingest_time) FILTER (WHERE NOT is_start) AS e_end_lat,
         arg_max_null(passenger_cnt, ingest_time) FILTER (WHERE NOT is_start) AS e_passenger_cnt,
         arg_max_null(taxi_id, ingest_time) FILTER (WHERE NOT is_start) AS e_taxi_id,
         arg_max_null(driver_id, ingest_time) FILTER (WHERE NOT is_start) AS e_driver_id,
         max(ingest_time) FILTER (WHERE is_start) AS s_ingest
  FROM taxi_rides GROUP BY ride_id
), k AS (SELECT * FROM (VALUES (true), (false)) v(is_start))
SELECT ride_id, k.is_start, CASE WHEN k.is_start THEN s_time ELSE e_time END AS event_time, s_start_lon AS start_lon, s_start_lat AS start_lat, s_end_lon AS end_lon, s_end_lat AS end_lat, s_passenger_cnt AS passenger_cnt, s_taxi_id AS taxi_id, s_driver_id AS driver_id, s_ingest AS ingest_time
FROM latest, k WHERE n_s > 0 AND n_e > 0
