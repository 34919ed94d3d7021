-- Established heading: trunc(degrees(atan2(dlat, dlon * cos(start_lat)))) + 179.
SELECT ride_id, CASE WHEN start_lon IS NOT NULL AND NOT isnan(CAST(start_lon AS DOUBLE)) AND start_lat IS NOT NULL AND NOT isnan(CAST(start_lat AS DOUBLE)) AND end_lon IS NOT NULL AND NOT isnan(CAST(end_lon AS DOUBLE)) AND end_lat IS NOT NULL AND NOT isnan(CAST(end_lat AS DOUBLE)) THEN
  CAST(trunc(degrees(atan2(CAST(end_lat - start_lat AS DOUBLE), CAST(end_lon - start_lon AS DOUBLE) * cos(CAST(start_lat AS DOUBLE))))) AS INTEGER) + 179 END AS heading
FROM taxi_rides WHERE is_start
