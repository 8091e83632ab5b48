-- Whether the stored index is in step with the current chunks.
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
chunks AS (
  SELECT sha256(concat_ws('||', record_id, content_hash, CAST(chunk_index AS VARCHAR))) AS chunk_key, *
  FROM (
    SELECT *, CAST(start // 400 AS INTEGER) AS chunk_index,
           substring(content, start + 1, 500) AS chunk,
           CAST(length(substring(content, start + 1, 500)) AS INTEGER) AS chunk_length
    FROM (SELECT *, unnest(range(0, length(content), 400)) AS start FROM latest WHERE length(content) > 0))
  WHERE chunk_length > 50
),
counts AS (
  SELECT (SELECT count(*) FROM indexed_chunks) AS indexed,
         (SELECT count(*) FROM chunks WHERE chunk_key NOT IN (SELECT chunk_key FROM indexed_chunks)) AS missing,
         (SELECT count(*) FROM indexed_chunks g
           WHERE g.chunk_key NOT IN (SELECT chunk_key FROM chunks) OR NOT (g.embedding IS NOT NULL AND len(g.embedding) = 32 AND list_bool_or(list_transform(g.embedding, lambda x: x <> 0)))) AS stale
)
SELECT indexed, missing, stale, CASE WHEN missing = 0 AND stale = 0 THEN 'ready' ELSE 'out_of_date' END AS state,
       missing = 0 AND stale = 0 AS ready
FROM counts
