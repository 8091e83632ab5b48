-- Compaction keeps exactly the input rows.
SELECT * FROM policy_deliveries
