-- Numbered five-line blocks per hit, in rank order, joined by blank lines.
WITH probe AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY embedded_at DESC, probe_id DESC) AS rn
                 FROM search_probes WHERE request_id IS NOT NULL) WHERE rn = 1
),
q AS (
  SELECT r.request_id, coalesce(r.num_results, 3) AS k, p.embedding
  FROM ask_requests r JOIN probe p USING (request_id)
  WHERE p.embedding IS NOT NULL AND len(p.embedding) = 32
    AND list_bool_or(list_transform(p.embedding, lambda x: x <> 0)) AND coalesce(r.num_results, 3) >= 1
),
ix AS (SELECT * FROM indexed_chunks WHERE embedding IS NOT NULL AND len(embedding) = 32 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
scored AS (
  SELECT q.request_id, q.k, ix.chunk_key, ix.chunk, ix.source_file, ix.category,
         round(list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(ix.embedding AS DOUBLE[])), 6) AS score
  FROM q CROSS JOIN ix
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_key) AS rank FROM scored),
hits AS (
  SELECT request_id, CAST(rank AS INTEGER) AS rank, chunk_key, chunk, source_file, category, CAST(score AS DOUBLE) AS score
  FROM ranked WHERE rank <= k
)
SELECT request_id,
       string_agg('[Source ' || rank || ']' || chr(10) || 'source_file: ' || coalesce(source_file, 'None') || chr(10)
                  || 'category: ' || coalesce(category, 'None') || chr(10) || 'chunk_key: ' || coalesce(chunk_key, 'None')
                  || chr(10) || 'text: ' || coalesce(chunk, 'None'), chr(10) || chr(10) ORDER BY rank) AS context,
       CAST(count(*) AS INTEGER) AS n_blocks
FROM hits GROUP BY request_id
