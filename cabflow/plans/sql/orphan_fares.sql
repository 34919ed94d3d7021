-- Fares of rides absent from the ride feed, counted per ride.
SELECT ride_id, count(*) AS fares FROM taxi_fares
WHERE ride_id NOT IN (SELECT ride_id FROM taxi_rides) GROUP BY ride_id
