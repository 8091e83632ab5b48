-- Bronze after two landing runs (before and from 2025-07-01), widened with owner, tags and review.
WITH first_files AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at, file_id) AS rn
                 FROM landing_files) WHERE rn = 1
),
f AS (
  SELECT file_id, file_path, body, modified_at, json_valid(body) AS ok FROM first_files
),
records AS (
  SELECT file_id, file_path, modified_at, false AS is_corrupt, CAST(i - 1 AS INTEGER) AS record_index, rec
  FROM (SELECT *, CAST(body AS JSON[]) AS recs FROM f WHERE ok AND json_type(CAST(body AS JSON)) = 'ARRAY'),
       LATERAL (SELECT unnest(recs) AS rec, unnest(generate_series(1, len(recs))) AS i)
  UNION ALL
  SELECT file_id, file_path, modified_at, false, 0, CAST(body AS JSON) FROM f WHERE ok AND json_type(CAST(body AS JSON)) <> 'ARRAY'
  UNION ALL
  SELECT file_id, file_path, modified_at, true, NULL, NULL FROM f WHERE NOT ok
),
fields AS (
  SELECT CASE WHEN json_type(rec, '$.source_file') = 'VARCHAR' THEN json_extract_string(rec, '$.source_file')
            WHEN json_type(rec, '$.source_file') IN ('NULL') OR json_type(rec, '$.source_file') IS NULL THEN NULL
            ELSE CAST(json_extract(rec, '$.source_file') AS VARCHAR) END AS source_file,
         CASE WHEN json_type(rec, '$.path') = 'VARCHAR' THEN json_extract_string(rec, '$.path')
            WHEN json_type(rec, '$.path') IN ('NULL') OR json_type(rec, '$.path') IS NULL THEN NULL
            ELSE CAST(json_extract(rec, '$.path') AS VARCHAR) END AS path,
         CASE WHEN json_type(rec, '$.category') = 'VARCHAR' THEN json_extract_string(rec, '$.category')
            WHEN json_type(rec, '$.category') IN ('NULL') OR json_type(rec, '$.category') IS NULL THEN NULL
            ELSE CAST(json_extract(rec, '$.category') AS VARCHAR) END AS category,
         CASE WHEN json_type(rec, '$.content') = 'VARCHAR' THEN json_extract_string(rec, '$.content')
            WHEN json_type(rec, '$.content') IN ('NULL') OR json_type(rec, '$.content') IS NULL THEN NULL
            ELSE CAST(json_extract(rec, '$.content') AS VARCHAR) END AS content,
         CASE WHEN json_type(rec, '$.owner') = 'VARCHAR' THEN json_extract_string(rec, '$.owner')
            WHEN json_type(rec, '$.owner') IN ('NULL') OR json_type(rec, '$.owner') IS NULL THEN NULL
            ELSE CAST(json_extract(rec, '$.owner') AS VARCHAR) END AS owner,
         CAST(json_extract(rec, '$.tags') AS VARCHAR[]) AS tags,
         json_transform(json_extract(rec, '$.review'), '{"approved_by": "VARCHAR", "cycle_months": "BIGINT"}') AS review,
         file_path AS source_path,
         CASE WHEN modified_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN TIMESTAMPTZ '2025-06-30 00:00:00+00'
              ELSE TIMESTAMPTZ '2025-12-31 00:00:00+00' END AS ingested_at
  FROM records WHERE NOT is_corrupt
)
SELECT sha256(concat_ws('||', source_file, path)) AS record_id, sha256(concat_ws('||', content, category)) AS content_hash,
       source_file, path, category, content, owner, tags, review, source_path, ingested_at
FROM fields
