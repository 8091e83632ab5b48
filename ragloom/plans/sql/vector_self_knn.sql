-- Five most similar other usable vectors of every usable 64-value vector.
WITH v AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
scored AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id,
         round(list_cosine_similarity(CAST(a.embedding AS DOUBLE[]), CAST(b.embedding AS DOUBLE[])), 6) AS score
  FROM v a JOIN v b ON a.vec_id <> b.vec_id
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, CAST(score AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbour_id) AS rank FROM scored)
WHERE rank <= 5
