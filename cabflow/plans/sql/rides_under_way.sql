-- Rides with START <= minute < END, and their distinct cabs, at each whole minute.
WITH trip AS (
  SELECT ride_id, arg_max(event_time, ingest_time) FILTER (WHERE is_start) AS s,
         arg_max(taxi_id, ingest_time) FILTER (WHERE is_start) AS taxi_id,
         arg_max(event_time, ingest_time) FILTER (WHERE NOT is_start) AS e
  FROM taxi_rides GROUP BY ride_id
), span AS (
  SELECT ride_id, taxi_id, s, e, unnest(range(epoch_us(s) // 60000000, epoch_us(e) // 60000000 + 1)) AS m
  FROM trip WHERE s < e
)
SELECT to_timestamp(m * 60) AS minute, count(*) AS rides, count(DISTINCT taxi_id) AS cabs
FROM span WHERE epoch_us(s) <= m * 60000000 AND m * 60000000 < epoch_us(e) GROUP BY m
