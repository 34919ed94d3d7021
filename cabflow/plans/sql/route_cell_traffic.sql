-- Distinct cleansed trips whose corrected route crosses each cell.
WITH t AS (
  SELECT ride_id, arg_max_null(start_lon, ingest_time) AS lon1, arg_max_null(start_lat, ingest_time) AS lat1,
         arg_max_null(end_lon, ingest_time) AS lon2, arg_max_null(end_lat, ingest_time) AS lat2
  FROM taxi_rides WHERE is_start AND (NOT isnan(CAST(start_lon AS DOUBLE)) AND NOT isnan(CAST(start_lat AS DOUBLE)) AND CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0) AND (NOT isnan(CAST(end_lon AS DOUBLE)) AND NOT isnan(CAST(end_lat AS DOUBLE)) AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0) GROUP BY ride_id
), g AS (
  SELECT ride_id,
         CAST(floor((74.05e0 - abs(CAST(lon1 AS DOUBLE))) / 0.0014e0) AS BIGINT) AS x1,
         CAST(floor((41e0 - CAST(lat1 AS DOUBLE)) / 0.00125e0) AS BIGINT) AS y1,
         CAST(floor((74.05e0 - abs(CAST(lon2 AS DOUBLE))) / 0.0014e0) AS BIGINT) AS x2,
         CAST(floor((41e0 - CAST(lat2 AS DOUBLE)) / 0.00125e0) AS BIGINT) AS y2
  FROM t
), w AS (
  SELECT ride_id,
         CASE WHEN x1 <= x2 THEN x1 ELSE x2 END AS sx, CASE WHEN x1 <= x2 THEN y1 ELSE y2 END AS sy,
         CASE WHEN x1 <= x2 THEN x2 ELSE x1 END AS ex, CASE WHEN x1 <= x2 THEN y2 ELSE y1 END AS ey
  FROM g
), p AS (SELECT *, ex - sx AS dx, ey - sy AS dy, abs(ey - sy) / ((ex - sx) + 1e-8) AS m FROM w),
cols AS (SELECT *, unnest(range(0, dx + 1)) AS i FROM p),
span AS (
  SELECT *, CASE WHEN i = 0 THEN 0 ELSE CAST(ceil((i - 0.5) * m - 0.45) AS BIGINT) END AS lo FROM cols
), span2 AS (
  SELECT *, CASE WHEN i = dx THEN abs(dy) ELSE greatest(lo, CAST(floor((i + 0.5) * m - 0.55) AS BIGINT) + 1) END AS hi FROM span
), cells AS (SELECT ride_id, sx, sy, dy, i, unnest(range(lo, hi + 1)) AS k FROM span2)
SELECT CAST((sx + i) + 250 * (sy + sign(dy) * k) AS INTEGER) AS cell, count(DISTINCT ride_id) AS rides
FROM cells GROUP BY 1
