-- Instructions, policy context and question per request with hits.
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
),
resolved AS (
  SELECT r.request_id,
         regexp_replace(r.question, '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS custom,
         p.question AS preset_question,
         (SELECT min(question) FROM question_presets WHERE is_default) AS default_question
  FROM ask_requests r LEFT JOIN question_presets p ON p.preset = r.preset
),
questions AS (
  SELECT request_id,
         CASE WHEN coalesce(custom, '') <> '' THEN custom
              WHEN preset_question IS NOT NULL THEN preset_question ELSE default_question END AS question,
         CASE WHEN coalesce(custom, '') <> '' THEN 'custom'
              WHEN preset_question IS NOT NULL THEN 'preset' ELSE 'default' END AS source
  FROM resolved
),
contexts AS (
  SELECT request_id,
         string_agg('[Source ' || rank || ']' || chr(10) || 'source_file: ' || coalesce(source_file, 'None') || chr(10)
                    || 'category: ' || coalesce(category, 'None') || chr(10) || 'chunk_key: ' || coalesce(chunk_key, 'None')
                    || chr(10) || 'text: ' || coalesce(chunk, 'None'), chr(10) || chr(10) ORDER BY rank) AS context
  FROM hits GROUP BY request_id
)
SELECT c.request_id,
       'Answer only from the policy context. If the answer is not there, say: Not found in the provided policies. '
       || 'Start with the decision: Allowed, Not allowed, Conditional or Not found. Name the source_file you used.'
       || chr(10) || chr(10) || 'Policy context:' || chr(10) || c.context || chr(10) || chr(10) || 'Question:' || chr(10)
       || q.question || chr(10) AS prompt
FROM contexts c JOIN questions q USING (request_id)
