-- Groups of identical delivery rows, all columns compared, NULL equal to NULL.
SELECT source_file, path, source_path, ingested_at, count(*) AS n_copies
FROM policy_deliveries
GROUP BY source_file, path, category, content, title, owner, effective_date, tags, meta,
         source_path, landed_at, ingested_at
HAVING count(*) > 1
