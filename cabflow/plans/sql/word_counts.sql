-- Occurrences of each space-separated token over all lines.
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines WHERE value IS NOT NULL
), w AS (SELECT unnest(toks) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
