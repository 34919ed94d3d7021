-- Distinct rides picked up and dropped off per grid cell and UTC 15-minute window of event time.
WITH kept AS (
  SELECT ride_id, is_start, event_time,
         CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
         CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
  FROM taxi_rides
  WHERE NOT isnan(CAST(start_lon AS DOUBLE)) AND NOT isnan(CAST(start_lat AS DOUBLE))
    AND CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
    AND NOT isnan(CAST(end_lon AS DOUBLE)) AND NOT isnan(CAST(end_lat AS DOUBLE))
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
)
SELECT to_timestamp(floor(epoch_us(event_time) / 900000000) * 900) AS window_start,
       CAST(CAST(floor((74.05e0 - abs(CAST(lon AS DOUBLE))) / 0.0014e0) AS BIGINT)
            + 250 * CAST(floor((41e0 - CAST(lat AS DOUBLE)) / 0.00125e0) AS BIGINT) AS INTEGER) AS cell,
       count(DISTINCT ride_id) FILTER (WHERE is_start) AS pickups,
       count(DISTINCT ride_id) FILTER (WHERE NOT is_start) AS dropoffs
FROM kept GROUP BY 1, 2
