-- Every cab's newest event: occupied or free, since when and where.
SELECT taxi_id, b.is_start AS occupied, b.event_time AS since, b.ride_id AS ride_id, b.driver_id AS driver_id,
       if(b.is_start, b.start_lon, b.end_lon) AS lon, if(b.is_start, b.start_lat, b.end_lat) AS lat
FROM (SELECT taxi_id, arg_max(t, (event_time, NOT is_start, ride_id, ingest_time)) AS b FROM taxi_rides t GROUP BY taxi_id)
