-- Stored vectors with a problem, named by the first that applies.
SELECT chunk_key, embedding_model, problem, CAST(CASE WHEN embedding IS NULL THEN NULL ELSE len(embedding) END AS INTEGER) AS n_values
FROM (
  SELECT *, CASE
    WHEN embedding IS NULL THEN 'null'
    WHEN len(embedding) = 0 THEN 'empty'
    WHEN len(embedding) <> 32 THEN 'wrong_length'
    WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
    WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
  END AS problem FROM indexed_chunks)
WHERE problem IS NOT NULL
