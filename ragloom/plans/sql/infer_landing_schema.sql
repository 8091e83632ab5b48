-- Top-level fields of valid landing records: JSON type, presence and nulls.
WITH f AS (
  SELECT file_id, file_path, body, json_valid(body) AS ok FROM landing_files
),
records AS (
  SELECT file_id, file_path, false AS is_corrupt, CAST(i - 1 AS INTEGER) AS record_index, rec
  FROM (SELECT *, CAST(body AS JSON[]) AS recs FROM f WHERE ok AND json_type(CAST(body AS JSON)) = 'ARRAY'),
       LATERAL (SELECT unnest(recs) AS rec, unnest(generate_series(1, len(recs))) AS i)
  UNION ALL
  SELECT file_id, file_path, false, 0, CAST(body AS JSON) FROM f WHERE ok AND json_type(CAST(body AS JSON)) <> 'ARRAY'
  UNION ALL
  SELECT file_id, file_path, true, NULL, NULL FROM f WHERE NOT ok
),
fields AS (
  SELECT k AS field, json_type(rec, '$."' || k || '"') AS t
  FROM records, unnest(json_keys(rec)) AS u(k)
  WHERE NOT is_corrupt AND json_type(rec) = 'OBJECT'
),
typed AS (
  SELECT field, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                     WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'object'
                     WHEN t = 'NULL' THEN 'null' ELSE lower(t) END AS t
  FROM fields
)
SELECT field,
       CASE WHEN count(DISTINCT t) FILTER (WHERE t <> 'null') = 0 THEN 'null'
            WHEN count(DISTINCT t) FILTER (WHERE t <> 'null') = 1 THEN min(t) FILTER (WHERE t <> 'null')
            ELSE 'mixed' END AS json_type,
       count(*) AS n_records, count(*) FILTER (WHERE t = 'null') AS n_null
FROM typed GROUP BY field
