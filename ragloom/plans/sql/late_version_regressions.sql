-- Documents whose newest version by ingestion landed before another delivered version.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id
    ORDER BY ingested_at DESC, source_path DESC, content_hash DESC, landed_at DESC) AS rn FROM keyed) WHERE rn = 1
),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id
    ORDER BY landed_at DESC, source_path DESC, content_hash DESC, ingested_at DESC) AS rn FROM keyed) WHERE rn = 1
)
SELECT l.record_id, l.content_hash AS latest_content_hash, l.landed_at AS latest_landed_at,
       l.ingested_at AS latest_ingested_at, n.content_hash AS newest_content_hash,
       n.landed_at AS newest_landed_at, n.ingested_at AS newest_ingested_at
FROM latest l JOIN newest n USING (record_id)
WHERE l.content_hash <> n.content_hash AND n.landed_at > l.landed_at
