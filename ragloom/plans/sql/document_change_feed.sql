-- New and changed newest versions between 2025-04-01 and 2025-10-01.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
s1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id
  ORDER BY ingested_at DESC, source_path DESC, content_hash DESC) AS rn
  FROM keyed WHERE ingested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00') WHERE rn = 1),
s2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id
  ORDER BY ingested_at DESC, source_path DESC, content_hash DESC) AS rn
  FROM keyed WHERE ingested_at <= TIMESTAMPTZ '2025-10-01 00:00:00+00') WHERE rn = 1)
SELECT s2.record_id, CASE WHEN s1.record_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       s1.content_hash AS old_content_hash, s2.content_hash AS new_content_hash,
       s1.ingested_at AS old_ingested_at, s2.ingested_at AS new_ingested_at
FROM s2 LEFT JOIN s1 USING (record_id)
WHERE s1.record_id IS NULL OR s1.content_hash <> s2.content_hash
