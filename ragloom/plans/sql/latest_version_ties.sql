-- Documents whose newest ingestion batch holds more than one distinct version.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
last_batch AS (
  SELECT k.* FROM keyed k
  JOIN (SELECT record_id, max(ingested_at) AS t FROM keyed GROUP BY record_id) m
    ON k.record_id = m.record_id AND k.ingested_at = m.t
),
winner AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id
    ORDER BY source_path DESC, content_hash DESC) AS rn FROM last_batch) WHERE rn = 1
)
SELECT b.record_id, any_value(b.ingested_at) AS ingested_at, count(DISTINCT b.content_hash) AS n_versions,
       any_value(w.content_hash) AS winner_content_hash
FROM last_batch b JOIN winner w USING (record_id)
GROUP BY b.record_id HAVING count(DISTINCT b.content_hash) > 1
