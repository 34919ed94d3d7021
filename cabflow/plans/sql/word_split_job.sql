-- One row per space-separated token with its 0-based position.
WITH t AS (
  SELECT line_id,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines WHERE value IS NOT NULL
)
SELECT line_id, CAST(unnest(range(0, len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM t
