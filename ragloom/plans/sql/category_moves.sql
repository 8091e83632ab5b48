-- Category changes between consecutive distinct deliveries of a document.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
rows AS (SELECT DISTINCT record_id, ingested_at, source_path, content_hash, category FROM keyed),
ordered AS (
  SELECT *, lag(category) OVER w AS old_category, row_number() OVER w AS n
  FROM rows
  WINDOW w AS (PARTITION BY record_id ORDER BY ingested_at, source_path, content_hash, category NULLS FIRST)
)
SELECT record_id, ingested_at AS moved_at, old_category, category AS new_category
FROM ordered WHERE n > 1 AND category IS DISTINCT FROM old_category
