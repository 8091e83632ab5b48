-- Chunks current on 2025-08-15 according to the replayed history.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
bv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_id, ingested_at
      ORDER BY source_path DESC, content_hash DESC,
               source_file DESC NULLS LAST, path DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1
),
marked AS (
  SELECT *, CASE WHEN length(content) > 50 THEN content_hash END AS state,
         lag(CASE WHEN length(content) > 50 THEN content_hash END)
           OVER (PARTITION BY record_id ORDER BY ingested_at) AS prev_state
  FROM bv
),
periods AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY record_id ORDER BY ingested_at) AS valid_to
  FROM marked WHERE state IS DISTINCT FROM prev_state
),
opened AS (SELECT * FROM periods WHERE state IS NOT NULL),
chunks AS (
  SELECT sha256(concat_ws('||', record_id, content_hash, CAST(chunk_index AS VARCHAR))) AS chunk_key, *
  FROM (
    SELECT *, CAST(start // 400 AS INTEGER) AS chunk_index,
           substring(content, start + 1, 500) AS chunk,
           CAST(length(substring(content, start + 1, 500)) AS INTEGER) AS chunk_length
    FROM (SELECT *, unnest(range(0, length(content), 400)) AS start FROM opened WHERE length(content) > 0))
  WHERE chunk_length > 50
),
history AS (
  SELECT chunk_key, record_id, chunk_index, chunk, chunk_length, category, source_file, path, content_hash, ingested_at, ingested_at AS processed_at, ingested_at AS valid_from,
         valid_to, valid_to IS NULL AS is_current
  FROM chunks
)
SELECT chunk_key, record_id, chunk_index, chunk, chunk_length, category, source_file, path, content_hash, ingested_at, valid_from, valid_to FROM history
WHERE valid_from <= TIMESTAMPTZ '2025-08-15 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-08-15 00:00:00+00' < valid_to)
