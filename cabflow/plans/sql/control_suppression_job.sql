-- Data records not blocked by an earlier-or-equal control record of the same key.
SELECT d.seq, d.value, d.ingest_time FROM data_words d
WHERE d.value IS NULL OR NOT EXISTS (
  SELECT 1 FROM control_words c WHERE c.value = d.value AND c.ingest_time <= d.ingest_time)
