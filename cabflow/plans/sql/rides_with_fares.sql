-- Every START event joined to every fare of the same ride.
SELECT r.ride_id, r.is_start, r.event_time, r.start_lon, r.start_lat, r.end_lon, r.end_lat, r.passenger_cnt,
       r.taxi_id, r.driver_id, r.ingest_time, f.taxi_id AS fare_taxi_id, f.driver_id AS fare_driver_id,
       f.start_time, f.payment_type, f.tip, f.tolls, f.total_fare, f.ingest_time AS fare_ingest_time
FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id
WHERE r.is_start
