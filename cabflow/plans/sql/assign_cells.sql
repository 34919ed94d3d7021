-- Every ride event with the grid cells of its endpoints, no cleansing.
SELECT ride_id, is_start, event_time, CASE WHEN start_lon IS NULL OR start_lat IS NULL OR isnan(CAST(start_lon AS DOUBLE)) OR isnan(CAST(start_lat AS DOUBLE)) THEN NULL ELSE CAST(CAST(floor((74.05e0 - abs(CAST(start_lon AS DOUBLE))) / 0.0014e0) AS BIGINT) + 250 * CAST(floor((41e0 - CAST(start_lat AS DOUBLE)) / 0.00125e0) AS BIGINT) AS INTEGER) END AS start_cell, CASE WHEN end_lon IS NULL OR end_lat IS NULL OR isnan(CAST(end_lon AS DOUBLE)) OR isnan(CAST(end_lat AS DOUBLE)) THEN NULL ELSE CAST(CAST(floor((74.05e0 - abs(CAST(end_lon AS DOUBLE))) / 0.0014e0) AS BIGINT) + 250 * CAST(floor((41e0 - CAST(end_lat AS DOUBLE)) / 0.00125e0) AS BIGINT) AS INTEGER) END AS end_cell
FROM taxi_rides
