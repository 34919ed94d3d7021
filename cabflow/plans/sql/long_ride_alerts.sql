-- Rides with a START that never ended or lasted over two hours.
WITH latest AS (
  SELECT ride_id,
         arg_max_null(event_time, ingest_time) FILTER (WHERE is_start) AS s_time,
         arg_max_null(event_time, ingest_time) FILTER (WHERE NOT is_start) AS e_time,
         count(*) FILTER (WHERE is_start) AS n_s,
         count(*) FILTER (WHERE NOT is_start) AS n_e
  FROM taxi_rides GROUP BY ride_id
)
SELECT ride_id, s_time AS start_time, e_time AS end_time FROM latest
WHERE n_s > 0 AND (n_e = 0 OR e_time - s_time > INTERVAL 2 HOUR)
