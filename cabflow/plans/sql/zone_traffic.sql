-- Rides into, out of and within a zone by hour; its border belongs to it.
WITH corners AS (
  SELECT * FROM (VALUES (1, -74.03125e0, 40.6875e0), (2, -73.96875e0, 40.71875e0), (3, -73.9375e0, 40.8125e0),
                        (4, -73.96875e0, 40.78125e0), (5, -74.0e0, 40.8125e0)) t(n, x, y)
), sides AS (SELECT a.x AS a, a.y AS b, c.x AS c, c.y AS d FROM corners a JOIN corners c ON c.n = a.n % 5 + 1),
starts AS (
  SELECT ride_id, unnest(arg_max(struct_pack(t := event_time, sx := start_lon, sy := start_lat, ex := end_lon, ey := end_lat), ingest_time))
  FROM taxi_rides WHERE is_start GROUP BY ride_id
), ends AS (
  SELECT ride_id, t, unnest([{'k': 's', 'x': CAST(sx AS DOUBLE), 'y': CAST(sy AS DOUBLE)}, {'k': 'e', 'x': CAST(ex AS DOUBLE), 'y': CAST(ey AS DOUBLE)}]) AS p
  FROM starts WHERE NOT isnan(sx) AND NOT isnan(sy) AND NOT isnan(ex) AND NOT isnan(ey)
), tested AS (
  SELECT ride_id, t, p.k AS k, p.x AS x, p.y AS y, a, b, c, d, (c - a) * (p.y - b) - (d - b) * (p.x - a) AS turn FROM ends, sides
), held AS (
  SELECT ride_id, t, k, count(*) FILTER ((b > y) <> (d > y) AND (turn > 0) = (d > b)) % 2 = 1
         OR bool_or(turn = 0 AND x BETWEEN least(a, c) AND greatest(a, c) AND y BETWEEN least(b, d) AND greatest(b, d)) AS held
  FROM tested GROUP BY ride_id, t, k
), both_ends AS (SELECT ride_id, t, bool_or(held AND k = 's') AS f, bool_or(held AND k = 'e') AS i FROM held GROUP BY ride_id, t)
SELECT date_trunc('hour', t) AS hour_start, count(*) FILTER (NOT f) AS entering, count(*) FILTER (NOT i) AS leaving,
       count(*) FILTER (f AND i) AS within
FROM both_ends WHERE f OR i GROUP BY 1
