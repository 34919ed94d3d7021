-- START events paired with fares, one waiting record per ride, in arrival order:
-- a new run starts where a record has the same side as the previous one, and
-- rows 0-1, 2-3, ... of each run pair up.
WITH tagged AS (
  SELECT ride_id, ingest_time, 0 AS side, r AS rr FROM taxi_rides r WHERE is_start
  UNION ALL BY NAME
  SELECT ride_id, ingest_time, 1 AS side, f AS ff FROM taxi_fares f
), seq AS (
  SELECT *, row_number() OVER w AS rn, coalesce(lag(side) OVER w = side, true) AS new_run
  FROM tagged WINDOW w AS (PARTITION BY ride_id ORDER BY ingest_time, side)
), runs AS (
  SELECT *, max(CASE WHEN new_run THEN rn END) OVER (PARTITION BY ride_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run_start,
         lead(new_run) OVER (PARTITION BY ride_id ORDER BY rn) AS next_new_run,
         lead(rr) OVER (PARTITION BY ride_id ORDER BY rn) AS next_rr,
         lead(ff) OVER (PARTITION BY ride_id ORDER BY rn) AS next_ff
  FROM seq
), pairs AS (
  SELECT coalesce(rr, next_rr) AS r, coalesce(ff, next_ff) AS f FROM runs
  WHERE (rn - run_start) % 2 = 0 AND next_new_run = false
)
SELECT r.ride_id, r.is_start, r.event_time, r.start_lon, r.start_lat, r.end_lon, r.end_lat, r.passenger_cnt,
       r.taxi_id, r.driver_id, r.ingest_time, f.taxi_id AS fare_taxi_id, f.driver_id AS fare_driver_id,
       f.start_time, f.payment_type, f.tip, f.tolls, f.total_fare, f.ingest_time AS fare_ingest_time
FROM pairs
