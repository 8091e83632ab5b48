-- Chunks of stale documents plus missing or unusable chunks, each once.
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
held AS (SELECT DISTINCT record_id, content_hash FROM chunks),
stored AS (
  SELECT h.record_id, bool_or(g.content_hash IS DISTINCT FROM h.content_hash) AS changed,
         bool_or(g.embedding_model IS DISTINCT FROM 'polyembed-base-v2') AS other_model
  FROM held h JOIN indexed_chunks g ON g.record_id = h.record_id GROUP BY h.record_id
),
stale AS (
  SELECT h.record_id, h.content_hash AS current_content_hash,
         CASE WHEN s.record_id IS NULL THEN 'new' WHEN s.changed THEN 'changed' WHEN s.other_model THEN 'model' END AS reason
  FROM held h LEFT JOIN stored s USING (record_id)
),
work AS (
  SELECT c.* FROM chunks c
  LEFT JOIN stale s ON s.record_id = c.record_id AND s.reason IS NOT NULL
  LEFT JOIN indexed_chunks g ON g.chunk_key = c.chunk_key
  WHERE s.record_id IS NOT NULL OR g.chunk_key IS NULL OR NOT (g.embedding IS NOT NULL AND len(g.embedding) = 32 AND list_bool_or(list_transform(g.embedding, lambda x: x <> 0)))
)
SELECT chunk_key, record_id, chunk_index, chunk, chunk_length, category, source_file, path, content_hash FROM work
