-- Kept chunks of every distinct delivered version, with its earliest delivery's metadata.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_id, content_hash
      ORDER BY ingested_at, source_file NULLS FIRST, path NULLS FIRST, category NULLS FIRST) AS rn
    FROM keyed) WHERE rn = 1
),
chunks AS (
  SELECT sha256(concat_ws('||', record_id, content_hash, CAST(chunk_index AS VARCHAR))) AS chunk_key, *
  FROM (
    SELECT *, CAST(start // 400 AS INTEGER) AS chunk_index,
           substring(content, start + 1, 500) AS chunk,
           CAST(length(substring(content, start + 1, 500)) AS INTEGER) AS chunk_length
    FROM (SELECT *, unnest(range(0, length(content), 400)) AS start FROM versions WHERE length(content) > 0))
  WHERE chunk_length > 50
)
SELECT chunk_key, record_id, chunk_index, chunk, chunk_length, category, source_file, path, content_hash, ingested_at FROM chunks
