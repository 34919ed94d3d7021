-- Each ride's latest fare with the START its cab had last made at or before the fare's start.
WITH paid AS (
  SELECT ride_id, unnest(arg_max(struct_pack(taxi_id := taxi_id, start_time := start_time), ingest_time)) FROM taxi_fares GROUP BY ride_id
), begun AS (
  SELECT ride_id, unnest(arg_max(struct_pack(taxi_id := taxi_id, t := event_time), ingest_time))
  FROM taxi_rides WHERE is_start GROUP BY ride_id
), times AS (SELECT taxi_id, t, min(ride_id) AS ride_id FROM begun GROUP BY taxi_id, t)
SELECT p.ride_id, p.taxi_id, p.start_time, b.ride_id AS matched_ride_id,
       (epoch_us(p.start_time) - epoch_us(b.t)) / 1e6 AS gap_seconds
FROM paid p ASOF LEFT JOIN times b ON p.taxi_id = b.taxi_id AND p.start_time >= b.t
