-- Rides whose first END reached the feed before their first START.
WITH f AS (
  SELECT ride_id,
         min(ingest_time) FILTER (WHERE is_start) AS start_ingest,
         min(ingest_time) FILTER (WHERE NOT is_start) AS end_ingest,
         arg_min_null(event_time, ingest_time) FILTER (WHERE is_start) AS start_time,
         arg_min_null(event_time, ingest_time) FILTER (WHERE NOT is_start) AS end_time
  FROM taxi_rides GROUP BY ride_id
)
SELECT * FROM f WHERE end_ingest < start_ingest
