-- The searchable table on first sync: key, vector, norm and payload.
SELECT chunk_key, embedding,
       sqrt(coalesce(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))), 0)) AS norm,
       chunk, source_file, category, path, record_id
FROM indexed_chunks
