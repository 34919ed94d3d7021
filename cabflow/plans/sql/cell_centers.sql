-- Centres of the start cells of cleansed START events.
WITH c AS (SELECT DISTINCT CASE WHEN start_lon IS NULL OR start_lat IS NULL OR isnan(CAST(start_lon AS DOUBLE)) OR isnan(CAST(start_lat AS DOUBLE)) THEN NULL ELSE CAST(CAST(floor((74.05e0 - abs(CAST(start_lon AS DOUBLE))) / 0.0014e0) AS BIGINT) + 250 * CAST(floor((41e0 - CAST(start_lat AS DOUBLE)) / 0.00125e0) AS BIGINT) AS INTEGER) END AS cell FROM taxi_rides WHERE is_start AND (NOT isnan(CAST(start_lon AS DOUBLE)) AND NOT isnan(CAST(start_lat AS DOUBLE)) AND CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0) AND (NOT isnan(CAST(end_lon AS DOUBLE)) AND NOT isnan(CAST(end_lat AS DOUBLE)) AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0)),
xy AS (SELECT cell, cell % 250 AS x, (cell - cell % 250) // 250 AS y FROM c)
SELECT cell, CAST(-(74.05e0 - 0.0014e0 * x - 0.0007e0) AS FLOAT) AS center_lon,
       CAST(41e0 - 0.00125e0 * y - 0.000625e0 AS FLOAT) AS center_lat FROM xy
