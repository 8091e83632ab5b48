-- Three best shared-document chunks per benchmark passage by hashed-token cosine.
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
  SELECT doc_id, sha256(concat_ws('||', record_id, content_hash, CAST(chunk_index AS VARCHAR))) AS chunk_key, chunk
  FROM (
    SELECT *, CAST(start // 400 AS INTEGER) AS chunk_index, substring(content, start + 1, 500) AS chunk
    FROM (SELECT *, unnest(range(0, length(content), 400)) AS start FROM keyed WHERE length(content) > 0))
  WHERE length(chunk) > 50
),
chunk_vectors AS (
  SELECT doc_id, chunk_key,
         list_transform(regexp_extract_all(lower(chunk), '[\p{L}\p{Nd}]+'),
                        lambda t: CAST(CAST('0x' || substr(md5(t), 1, 8) AS UBIGINT) % 64 AS INTEGER)) AS buckets
  FROM chunks
),
passage_vectors AS (
  SELECT item_id,
         list_transform(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+'),
                        lambda t: CAST(CAST('0x' || substr(md5(t), 1, 8) AS UBIGINT) % 64 AS INTEGER)) AS buckets
  FROM benchmark
),
cv AS (
  SELECT doc_id, chunk_key,
         list_transform(range(64), lambda i: CAST(len(list_filter(buckets, lambda b: b = i)) AS DOUBLE)) AS v
  FROM chunk_vectors WHERE len(buckets) > 0
),
pv AS (
  SELECT item_id,
         list_transform(range(64), lambda i: CAST(len(list_filter(buckets, lambda b: b = i)) AS DOUBLE)) AS v
  FROM passage_vectors WHERE len(buckets) > 0
),
scored AS (
  SELECT pv.item_id, cv.chunk_key, cv.doc_id, round(list_cosine_similarity(pv.v, cv.v), 6) AS score
  FROM pv CROSS JOIN cv
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, chunk_key, doc_id, CAST(score AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, chunk_key) AS rank FROM scored)
WHERE rank <= 3
