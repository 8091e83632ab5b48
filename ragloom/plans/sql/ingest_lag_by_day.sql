-- Deliveries per UTC ingestion day: rows, late rows, longest delay, distinct documents.
SELECT CAST(ingested_at AS DATE) AS ingest_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(landed_at) > 86400000000) AS n_late,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(landed_at)) / 1000000)) AS BIGINT) AS max_lag_seconds,
       count(DISTINCT {'source_file': source_file, 'path': path}) AS n_documents
FROM policy_deliveries GROUP BY 1
