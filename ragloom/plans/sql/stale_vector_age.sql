-- Stored vectors of outdated versions per model, with hours since the newest delivery.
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
outdated AS (
  SELECT g.record_id, g.embedding_model,
         (epoch_us((SELECT max(ingested_at) FROM policy_deliveries)) - epoch_us(l.ingested_at)) / 3600000000.0 AS lag
  FROM indexed_chunks g JOIN latest l ON g.record_id = l.record_id
  WHERE g.content_hash <> l.content_hash
)
SELECT embedding_model, count(*) AS n_vectors, count(DISTINCT record_id) AS n_documents,
       CAST(max(lag) AS DOUBLE) AS max_lag_hours, CAST(avg(lag) AS DOUBLE) AS avg_lag_hours
FROM outdated GROUP BY embedding_model
