-- Rides per cell and quarter of an hour: those that arrived within an hour of its end, and those that only came later.
WITH placed AS (
  SELECT ride_id, is_start, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
         CAST(floor((74.05e0 - abs(CAST(if(is_start, start_lon, end_lon) AS DOUBLE))) / 0.0014e0) AS INTEGER)
         + 250 * CAST(floor((41e0 - CAST(if(is_start, start_lat, end_lat) AS DOUBLE)) / 0.00125e0) AS INTEGER) AS cell,
         ingest_time > time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 75 MINUTE AS late
  FROM taxi_rides
  WHERE NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat)
    AND CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
), rides AS (SELECT window_start, cell, is_start, ride_id, bool_and(late) AS late FROM placed GROUP BY ALL)
SELECT window_start, cell, count(*) FILTER (is_start AND NOT late) AS pickups, count(*) FILTER (NOT is_start AND NOT late) AS dropoffs,
       count(*) FILTER (is_start AND late) AS late_pickups, count(*) FILTER (NOT is_start AND late) AS late_dropoffs
FROM rides GROUP BY window_start, cell
