-- Kept chunks of the generic documents table mapped to the raw policy shape.
WITH raw AS (
  SELECT doc_id, text AS content, lang AS category, 'doc_' || doc_id || '.txt' AS source_file,
         source || '/' || 'doc_' || doc_id || '.txt' AS path
  FROM documents
),
keyed AS (
  SELECT *, sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM raw
),
chunks AS (
  SELECT sha256(concat_ws('||', record_id, content_hash, CAST(chunk_index AS VARCHAR))) AS chunk_key, *
  FROM (
    SELECT *, CAST(start // 400 AS INTEGER) AS chunk_index,
           substring(content, start + 1, 500) AS chunk,
           CAST(length(substring(content, start + 1, 500)) AS INTEGER) AS chunk_length
    FROM (SELECT *, unnest(range(0, length(content), 400)) AS start FROM keyed WHERE length(content) > 0))
  WHERE chunk_length > 50
)
SELECT doc_id, chunk_key, record_id, chunk_index, chunk, chunk_length, content_hash FROM chunks
