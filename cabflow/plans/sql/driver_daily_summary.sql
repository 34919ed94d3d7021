-- Per driver and UTC day of the latest START: rides, fare and tip totals.
WITH s AS (SELECT ride_id, arg_max_null(driver_id, ingest_time) AS driver_id, arg_max_null(event_time, ingest_time) AS st
           FROM taxi_rides WHERE is_start GROUP BY ride_id),
fare AS (SELECT ride_id, arg_max_null(total_fare, ingest_time) AS total_fare, arg_max_null(tip, ingest_time) AS tip
         FROM taxi_fares GROUP BY ride_id)
SELECT driver_id, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(st) / 86400000000) AS INTEGER) AS DATE) AS day,
       count(*) AS rides, sum(CAST(total_fare AS DOUBLE)) AS fare_total, sum(CAST(tip AS DOUBLE)) AS tip_total
FROM s LEFT JOIN fare USING (ride_id) GROUP BY 1, 2
