-- Documents whose newest version has at most 50 characters.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_id
      ORDER BY ingested_at DESC, source_path DESC, content_hash DESC,
               source_file DESC NULLS LAST, path DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1
),
longest AS (SELECT record_id, bool_or(coalesce(length(content) > 50, false)) AS had_chunks FROM keyed GROUP BY record_id)
SELECT l.record_id, l.content_hash, l.source_file, l.path,
       CAST(coalesce(length(l.content), 0) AS INTEGER) AS content_length, g.had_chunks
FROM latest l JOIN longest g USING (record_id)
WHERE coalesce(length(l.content), 0) <= 50
