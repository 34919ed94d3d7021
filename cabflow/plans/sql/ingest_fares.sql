-- Fares with tip, tolls and total all usable.
SELECT * FROM taxi_fares WHERE tip IS NOT NULL AND NOT isnan(CAST(tip AS DOUBLE)) AND tolls IS NOT NULL AND NOT isnan(CAST(tolls AS DOUBLE)) AND total_fare IS NOT NULL AND NOT isnan(CAST(total_fare AS DOUBLE))
