-- Driver shifts: runs of events with no gap over 60 minutes.
WITH e AS (SELECT DISTINCT driver_id, ride_id, event_time FROM taxi_rides),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 60 MINUTE
                     THEN 1 ELSE 0 END AS new_s
      FROM e WINDOW w AS (PARTITION BY driver_id ORDER BY event_time)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY driver_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT driver_id, min(event_time) AS session_start, max(event_time) AS session_end, count(DISTINCT ride_id) AS rides
FROM s GROUP BY driver_id, sid
