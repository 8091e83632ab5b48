-- Every 500-character window (step 400) of each distinct version, short ones included.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
versions AS (SELECT DISTINCT record_id, content_hash, content FROM keyed WHERE length(content) > 0)
SELECT record_id, content_hash, CAST(start // 400 AS INTEGER) AS window_index,
       substring(content, start + 1, 500) AS "window",
       CAST(length(substring(content, start + 1, 500)) AS INTEGER) AS window_length
FROM (SELECT *, unnest(range(0, length(content), 400)) AS start FROM versions)
