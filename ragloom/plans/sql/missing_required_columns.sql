-- Required columns absent from the delivery and embedding-layer tables (none when complete).
SELECT layer, column_name FROM (
  SELECT 'bronze' AS layer, c AS column_name, i FROM (VALUES ('content', 1), ('source_file', 2), ('path', 3), ('category', 4)) t(c, i)
  WHERE c NOT IN (SELECT column_name FROM (DESCRIBE policy_deliveries))
  UNION ALL
  SELECT 'embedding', c, 10 + i FROM (VALUES ('chunk_key', 1), ('record_id', 2), ('chunk_index', 3), ('chunk', 4),
                                             ('chunk_length', 5), ('category', 6), ('source_file', 7), ('path', 8),
                                             ('content_hash', 9)) t(c, i)
  WHERE c NOT IN (SELECT column_name FROM (DESCRIBE indexed_chunks))
)
