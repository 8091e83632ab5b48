-- Chunk table of 2025-06-01 after one incremental refresh on 2025-09-01.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
keyed_silver AS (SELECT * FROM keyed WHERE ingested_at <= TIMESTAMPTZ '2025-06-01 00:00:00+00'),
latest_silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_id
      ORDER BY ingested_at DESC, source_path DESC, content_hash DESC,
               source_file DESC NULLS LAST, path DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM keyed_silver) WHERE rn = 1
),
chunks_silver AS (
  SELECT sha256(concat_ws('||', record_id, content_hash, CAST(chunk_index AS VARCHAR))) AS chunk_key, *
  FROM (
    SELECT *, CAST(start // 400 AS INTEGER) AS chunk_index,
           substring(content, start + 1, 500) AS chunk,
           CAST(length(substring(content, start + 1, 500)) AS INTEGER) AS chunk_length
    FROM (SELECT *, unnest(range(0, length(content), 400)) AS start FROM latest_silver WHERE length(content) > 0))
  WHERE chunk_length > 50
),
silver AS (
  SELECT chunk_key, record_id, chunk_index, chunk, chunk_length, category, source_file, path, content_hash, ingested_at, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS processed_at, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS valid_from,
         CAST(NULL AS TIMESTAMPTZ) AS valid_to, true AS is_current
  FROM chunks_silver
),
keyed_t2 AS (SELECT * FROM keyed WHERE ingested_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00'),
latest_t2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id
      ORDER BY ingested_at DESC, source_path DESC, content_hash DESC,
               source_file DESC NULLS LAST, path DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM keyed_t2) WHERE rn = 1
),
held AS (SELECT DISTINCT record_id, content_hash FROM silver WHERE is_current),
changed AS (
  SELECT l.* FROM latest_t2 l LEFT JOIN held h ON l.record_id = h.record_id
  WHERE h.content_hash IS NULL OR h.content_hash <> l.content_hash
),
new_chunks AS (
  SELECT sha256(concat_ws('||', record_id, content_hash, CAST(chunk_index AS VARCHAR))) AS chunk_key, *
  FROM (
    SELECT *, CAST(start // 400 AS INTEGER) AS chunk_index,
           substring(content, start + 1, 500) AS chunk,
           CAST(length(substring(content, start + 1, 500)) AS INTEGER) AS chunk_length
    FROM (SELECT *, unnest(range(0, length(content), 400)) AS start FROM changed WHERE length(content) > 0))
  WHERE chunk_length > 50
)
SELECT chunk_key, record_id, chunk_index, chunk, chunk_length, category, source_file, path, content_hash, ingested_at, processed_at, valid_from,
       CASE WHEN is_current AND record_id IN (SELECT record_id FROM changed) THEN TIMESTAMPTZ '2025-09-01 00:00:00+00' ELSE valid_to END AS valid_to,
       CASE WHEN is_current AND record_id IN (SELECT record_id FROM changed) THEN false ELSE is_current END AS is_current
FROM silver
UNION ALL
SELECT chunk_key, record_id, chunk_index, chunk, chunk_length, category, source_file, path, content_hash, ingested_at, TIMESTAMPTZ '2025-09-01 00:00:00+00', TIMESTAMPTZ '2025-09-01 00:00:00+00', CAST(NULL AS TIMESTAMPTZ), true FROM new_chunks
