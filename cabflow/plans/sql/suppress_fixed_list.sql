-- Data records whose key appears nowhere in the control list.
SELECT d.seq, d.value, d.ingest_time FROM data_words d
WHERE d.value IS NULL OR d.value NOT IN (SELECT value FROM control_words WHERE value IS NOT NULL)
