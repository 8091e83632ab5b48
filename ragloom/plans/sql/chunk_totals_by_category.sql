-- Current chunk totals per stored category.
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
)
SELECT category, count(*) AS n_chunks, count(DISTINCT record_id) AS n_documents,
       CAST(sum(chunk_length) AS BIGINT) AS n_chars, max(chunk_index) AS max_chunk_index
FROM chunks GROUP BY category
