-- Complete rides inside the city with their latest fare.
WITH latest AS (
  SELECT ride_id, arg_max(t, ingest_time) FILTER (is_start) AS s, arg_max(t, ingest_time) FILTER (NOT is_start) AS e
  FROM taxi_rides t GROUP BY ride_id
), paid AS (SELECT ride_id, arg_max(f, ingest_time) AS f FROM taxi_fares f GROUP BY ride_id)
SELECT ride_id, CAST(s.event_time AS DATE) AS day, s.driver_id AS driver_id, s.taxi_id AS taxi_id, s.passenger_cnt AS passenger_cnt,
       s.event_time AS start_time, e.event_time AS end_time, (epoch_us(e.event_time) - epoch_us(s.event_time)) / 60e6 AS minutes,
       CAST(floor((74.05e0 - abs(CAST(s.start_lon AS DOUBLE))) / 0.0014e0) AS INTEGER) + 250 * CAST(floor((41e0 - CAST(s.start_lat AS DOUBLE)) / 0.00125e0) AS INTEGER) AS start_cell,
       CAST(floor((74.05e0 - abs(CAST(s.end_lon AS DOUBLE))) / 0.0014e0) AS INTEGER) + 250 * CAST(floor((41e0 - CAST(s.end_lat AS DOUBLE)) / 0.00125e0) AS INTEGER) AS end_cell,
       110.25e0 * sqrt(CAST(s.start_lat - s.end_lat AS DOUBLE) ** 2 + (CAST(s.start_lon - s.end_lon AS DOUBLE) * cos(radians(CAST(s.end_lat AS DOUBLE)))) ** 2) AS distance_km,
       f.payment_type AS payment_type, f.tip AS tip, f.tolls AS tolls, f.total_fare AS total_fare
FROM latest JOIN paid USING (ride_id)
WHERE s IS NOT NULL AND e IS NOT NULL AND NOT isnan(s.start_lon) AND NOT isnan(s.start_lat) AND NOT isnan(s.end_lon) AND NOT isnan(s.end_lat)
  AND CAST(s.start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(s.start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
  AND CAST(s.end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(s.end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
