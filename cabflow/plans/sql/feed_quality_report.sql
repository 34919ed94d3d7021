-- Per UTC day of the events, how complete and clean the feeds were.
WITH marked AS (
  SELECT *, CAST(event_time AS DATE) AS day,
         start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL OR isnan(start_lon) OR isnan(start_lat)
         OR isnan(end_lon) OR isnan(end_lat) AS unusable
  FROM taxi_rides
), events AS (
  SELECT day, count(*) AS events, count(*) FILTER (unusable) AS unusable,
         count(*) FILTER (NOT unusable AND NOT (CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
           AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0)) AS outside,
         count(*) FILTER (ingest_time > event_time + INTERVAL 10 MINUTE) AS late
  FROM marked GROUP BY day
), different AS (SELECT day, count(*) AS n FROM (SELECT DISTINCT * FROM marked) GROUP BY day),
started AS (SELECT DISTINCT day, ride_id FROM marked WHERE is_start),
starts AS (
  SELECT day, count(*) AS started, count(*) FILTER (ride_id NOT IN (SELECT ride_id FROM taxi_rides WHERE NOT is_start)) AS without_end,
         count(*) FILTER (ride_id NOT IN (SELECT ride_id FROM taxi_fares)) AS without_fare
  FROM started GROUP BY day
)
SELECT day, events, events - n AS repeated, unusable, outside, late, coalesce(started, 0) AS started,
       coalesce(without_end, 0) AS without_end, coalesce(without_fare, 0) AS without_fare
FROM events JOIN different USING (day) LEFT JOIN starts USING (day)
