-- Rows and usable vectors per embedding model, for the index and the probes.
WITH tagged AS (
  SELECT 'index' AS source, embedding_model, embedding FROM indexed_chunks
  UNION ALL
  SELECT 'probes', embedding_model, embedding FROM search_probes
)
SELECT source, embedding_model, count(*) AS n_rows,
       count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = 32
                          AND list_bool_or(list_transform(embedding, lambda x: x <> 0))) AS n_usable
FROM tagged GROUP BY source, embedding_model
