-- Rejected landing items among first arrivals: invalid JSON or a missing identity or content field.
WITH first_files AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at, file_id) AS rn
                 FROM landing_files) WHERE rn = 1
),
f AS (
  SELECT file_id, file_path, body, json_valid(body) AS ok FROM first_files
),
records AS (
  SELECT file_id, file_path, false AS is_corrupt, CAST(i - 1 AS INTEGER) AS record_index, rec
  FROM (SELECT *, CAST(body AS JSON[]) AS recs FROM f WHERE ok AND json_type(CAST(body AS JSON)) = 'ARRAY'),
       LATERAL (SELECT unnest(recs) AS rec, unnest(generate_series(1, len(recs))) AS i)
  UNION ALL
  SELECT file_id, file_path, false, 0, CAST(body AS JSON) FROM f WHERE ok AND json_type(CAST(body AS JSON)) <> 'ARRAY'
  UNION ALL
  SELECT file_id, file_path, true, NULL, NULL FROM f WHERE NOT ok
)
SELECT file_id, file_path, record_index,
       CASE WHEN is_corrupt THEN 'invalid_json'
            WHEN json_type(rec, '$.source_file') IS NULL OR json_type(rec, '$.source_file') = 'NULL' THEN 'missing_source_file'
            WHEN json_type(rec, '$.path') IS NULL OR json_type(rec, '$.path') = 'NULL' THEN 'missing_path'
            WHEN json_type(rec, '$.content') IS NULL OR json_type(rec, '$.content') = 'NULL' THEN 'missing_content'
       END AS reason
FROM records
WHERE is_corrupt OR json_type(rec, '$.source_file') IS NULL OR json_type(rec, '$.source_file') = 'NULL'
   OR json_type(rec, '$.path') IS NULL OR json_type(rec, '$.path') = 'NULL'
   OR json_type(rec, '$.content') IS NULL OR json_type(rec, '$.content') = 'NULL'
