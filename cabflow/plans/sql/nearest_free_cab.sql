-- For each pick-up in the city, the nearest cab that became free at most ten minutes before.
WITH latest AS (
  SELECT ride_id, is_start, unnest(arg_max(struct_pack(t := epoch_us(event_time), taxi_id := taxi_id, start_lon := start_lon,
         start_lat := start_lat, end_lon := end_lon, end_lat := end_lat), ingest_time))
  FROM taxi_rides GROUP BY ride_id, is_start
), starts AS (SELECT * FROM latest WHERE is_start), ends AS (SELECT * FROM latest WHERE NOT is_start),
free AS (
  SELECT e.ride_id, e.taxi_id, e.t AS since, any_value(e.end_lon) AS lon, any_value(e.end_lat) AS lat,
         least(e.t + 600000000, min(s.t), min(n.t)) AS until
  FROM ends e LEFT JOIN starts s ON s.taxi_id = e.taxi_id AND s.t >= e.t LEFT JOIN ends n ON n.taxi_id = e.taxi_id AND n.t > e.t
       AND n.t <= e.t + 600000000
  WHERE NOT isnan(e.end_lon) AND NOT isnan(e.end_lat) AND CAST(e.end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0
    AND CAST(e.end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
  GROUP BY e.ride_id, e.taxi_id, e.t
), met AS (
  SELECT s.ride_id, f.taxi_id, 110.25e0 * sqrt(CAST(f.lat - s.start_lat AS DOUBLE) ** 2
         + (CAST(f.lon - s.start_lon AS DOUBLE) * cos(radians(CAST(s.start_lat AS DOUBLE)))) ** 2) AS km
  FROM starts s JOIN free f ON f.since < s.t AND s.t <= f.until
  WHERE NOT isnan(s.start_lon) AND NOT isnan(s.start_lat) AND CAST(s.start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0
    AND CAST(s.start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
)
SELECT ride_id, arg_min(taxi_id, (km, taxi_id)) AS nearest_taxi_id, min(km) AS distance_km FROM met GROUP BY ride_id
