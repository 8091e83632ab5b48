-- Top three chunks for the smallest usable probe by cosine similarity.
WITH probe AS (
  SELECT embedding FROM search_probes
  WHERE probe_id = (SELECT min(probe_id) FROM search_probes
                    WHERE embedding IS NOT NULL AND len(embedding) = 32
                      AND list_bool_or(list_transform(embedding, lambda x: x <> 0)))
),
ix AS (
  SELECT * FROM indexed_chunks
  WHERE embedding IS NOT NULL AND len(embedding) = 32 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
scored AS (
  SELECT ix.chunk_key, ix.chunk, ix.source_file, ix.category,
         round(list_cosine_similarity(CAST(p.embedding AS DOUBLE[]), CAST(ix.embedding AS DOUBLE[])), 6) AS score
  FROM probe p CROSS JOIN ix
)
SELECT CAST(rank AS INTEGER) AS rank, chunk_key, chunk, source_file, category, CAST(score AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, chunk_key) AS rank FROM scored) WHERE rank <= 3
