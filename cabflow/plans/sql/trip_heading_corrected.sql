-- Compass heading: east 0, south 90, west 180, north 270; null without movement.
WITH h AS (SELECT ride_id, CASE WHEN start_lon IS NOT NULL AND NOT isnan(CAST(start_lon AS DOUBLE)) AND start_lat IS NOT NULL AND NOT isnan(CAST(start_lat AS DOUBLE)) AND end_lon IS NOT NULL AND NOT isnan(CAST(end_lon AS DOUBLE)) AND end_lat IS NOT NULL AND NOT isnan(CAST(end_lat AS DOUBLE))
                 AND (end_lat - start_lat <> 0 OR end_lon - start_lon <> 0) THEN
  round(-degrees(atan2(CAST(end_lat - start_lat AS DOUBLE), CAST(end_lon - start_lon AS DOUBLE) * cos(radians(CAST(start_lat AS DOUBLE)))))) END AS a
  FROM taxi_rides WHERE is_start)
SELECT ride_id, CAST(((a % 360) + 360) % 360 AS INTEGER) AS heading FROM h
