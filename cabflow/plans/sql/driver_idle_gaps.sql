-- Each driver's longest gap of the day between a drop-off and the pick-up directly after it.
WITH e AS (
  SELECT is_start, arg_max(driver_id, ingest_time) AS driver_id, arg_max(event_time, ingest_time) AS t
  FROM taxi_rides GROUP BY ride_id, is_start
), n AS (
  SELECT *, lead(t) OVER w AS next_t, lead(is_start) OVER w AS next_start
  FROM e WINDOW w AS (PARTITION BY driver_id ORDER BY t, is_start DESC)
), r AS (
  SELECT *, CAST(t AS DATE) AS day,
         row_number() OVER (PARTITION BY driver_id, CAST(t AS DATE) ORDER BY next_t - t DESC, t) AS place
  FROM n WHERE NOT is_start AND next_start
)
SELECT driver_id, day, t AS idle_from, next_t AS idle_until,
       (epoch_us(next_t) - epoch_us(t)) / 1e6 / 60 AS minutes
FROM r WHERE place = 1
