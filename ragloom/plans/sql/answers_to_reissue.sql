-- Answers that cite a document version no longer in force, when asked or now.
WITH r AS (
  SELECT response_id, request_id, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY response_id) AS rn FROM answer_responses) WHERE rn = 1)
),
shapes AS (
  SELECT *,
         json_type(j, '$.choices') = 'ARRAY' AND json_array_length(j, '$.choices') > 0 AS has_choices,
         json_type(j, '$.predictions') = 'ARRAY' AND json_array_length(j, '$.predictions') > 0 AS has_predictions,
         json_extract(j, '$.choices[0].message.content') AS content,
         json_extract(j, '$.predictions[0]') AS first_prediction
  FROM r
),
texts AS (
  SELECT *,
         CASE
           WHEN coalesce(has_choices, false) THEN
             CASE WHEN json_type(content) = 'VARCHAR' THEN json_extract_string(content, '$')
                  WHEN json_type(content) = 'ARRAY' THEN
                    coalesce(array_to_string(list_filter(list_transform(
                      list_filter(CAST(content AS JSON[]), lambda p: json_extract_string(p, '$.type') = 'text'),
                      lambda p: json_extract_string(p, '$.text')), lambda t: t IS NOT NULL), ''), '')
             END
           WHEN coalesce(has_predictions, false) THEN
             CASE WHEN json_type(first_prediction) = 'VARCHAR' THEN json_extract_string(first_prediction, '$')
                  WHEN json_type(first_prediction) = 'OBJECT' THEN coalesce(
                    CASE WHEN json_type(first_prediction, '$.content') = 'VARCHAR'
                         THEN nullif(json_extract_string(first_prediction, '$.content'), '') END,
                    CASE WHEN json_type(first_prediction, '$.text') = 'VARCHAR'
                         THEN nullif(json_extract_string(first_prediction, '$.text'), '') END,
                    CASE WHEN json_type(first_prediction, '$.generated_text') = 'VARCHAR'
                         THEN nullif(json_extract_string(first_prediction, '$.generated_text'), '') END,
                    CASE WHEN json_type(first_prediction, '$.content') = 'VARCHAR'
                         THEN json_extract_string(first_prediction, '$.content') END,
                    CASE WHEN json_type(first_prediction, '$.text') = 'VARCHAR'
                         THEN json_extract_string(first_prediction, '$.text') END,
                    CASE WHEN json_type(first_prediction, '$.generated_text') = 'VARCHAR'
                         THEN json_extract_string(first_prediction, '$.generated_text') END)
             END
         END AS text
  FROM shapes
),
named AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body' WHEN j IS NULL THEN 'invalid_json'
                 WHEN text IS NULL THEN 'unsupported_format' WHEN text = '' THEN 'empty_answer' END AS error
  FROM texts
),
answered AS (SELECT request_id, requested_at FROM ask_requests JOIN named USING (request_id) WHERE error IS NULL),
probe AS (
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
cited AS (
  SELECT DISTINCT request_id, requested_at, record_id, content_hash
  FROM hits JOIN answered USING (request_id) JOIN indexed_chunks USING (chunk_key)
),
delivered AS (
  SELECT sha256(concat_ws('||', source_file, path)) AS record_id, sha256(concat_ws('||', content, category)) AS held, ingested_at, source_path
  FROM policy_deliveries
),
flags AS (
  SELECT request_id, c.record_id, c.content_hash,
         c.content_hash <> arg_max(held, (ingested_at, source_path, held)) FILTER (ingested_at <= requested_at) AS outdated_when_asked,
         c.content_hash <> arg_max(held, (ingested_at, source_path, held)) AS outdated_now
  FROM cited c JOIN delivered USING (record_id) GROUP BY request_id, requested_at, c.record_id, c.content_hash
)
SELECT * FROM flags WHERE outdated_when_asked OR outdated_now
