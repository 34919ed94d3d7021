-- Established distance of each event's own point to (-73.9947, 40.750626).
WITH q AS (SELECT ride_id, is_start, event_time,
                  CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
                  CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM taxi_rides)
SELECT ride_id, is_start, event_time, CASE WHEN lon IS NOT NULL AND NOT isnan(CAST(lon AS DOUBLE)) AND lat IS NOT NULL AND NOT isnan(CAST(lat AS DOUBLE)) THEN
  110.25e0 * sqrt(power(CAST(CAST(40.750626 AS FLOAT) - lat AS DOUBLE), 2)
                  + power(CAST(CAST(-73.9947 AS FLOAT) - lon AS DOUBLE) * cos(CAST(lat AS DOUBLE)), 2)) END AS distance
FROM q
