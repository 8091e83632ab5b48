-- Every delivery with its document identity and version fingerprint.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
)
SELECT record_id, content_hash, source_file, path, category, source_path, ingested_at FROM keyed
