-- Established planar distance of each START's trip (degree-valued cosine).
SELECT ride_id, CASE WHEN start_lon IS NOT NULL AND NOT isnan(CAST(start_lon AS DOUBLE)) AND start_lat IS NOT NULL AND NOT isnan(CAST(start_lat AS DOUBLE)) AND end_lon IS NOT NULL AND NOT isnan(CAST(end_lon AS DOUBLE)) AND end_lat IS NOT NULL AND NOT isnan(CAST(end_lat AS DOUBLE)) THEN
  110.25e0 * sqrt(power(CAST(start_lat - end_lat AS DOUBLE), 2) + power(CAST(start_lon - end_lon AS DOUBLE) * cos(CAST(end_lat AS DOUBLE)), 2)) END AS distance
FROM taxi_rides WHERE is_start
