-- Every control key: first block time, control count, data records suppressed.
WITH reg AS (
  SELECT value, min(ingest_time) AS first_blocked, count(*) AS controls
  FROM control_words WHERE value IS NOT NULL GROUP BY value
)
SELECT reg.value, reg.first_blocked, reg.controls,
       (SELECT count(*) FROM data_words d WHERE d.value = reg.value AND d.ingest_time >= reg.first_blocked) AS suppressed
FROM reg
