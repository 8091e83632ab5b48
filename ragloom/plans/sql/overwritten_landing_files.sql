-- Landing paths present more than once, with the version ingestion reads.
SELECT file_path, count(*) AS n_versions, arg_min(file_id, (modified_at, file_id)) AS read_file_id,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM landing_files GROUP BY file_path HAVING count(*) > 1
