-- Fares that started before 2020-01-02T12:00:00Z.
SELECT * FROM taxi_fares WHERE start_time < TIMESTAMPTZ '2020-01-02 12:00:00+00'
