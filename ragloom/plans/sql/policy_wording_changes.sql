-- Lines added and removed with every delivery of a document.
WITH keyed AS (
  SELECT *,
         sha256(concat_ws('||', source_file, path)) AS record_id,
         sha256(concat_ws('||', content, category)) AS content_hash
  FROM policy_deliveries
),
bv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_id, ingested_at
      ORDER BY source_path DESC, content_hash DESC,
               source_file DESC NULLS LAST, path DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1
),
steps AS (
  SELECT record_id, ingested_at AS changed_at, content AS later,
         lag(content) OVER w AS earlier, row_number() OVER w AS number
  FROM bv WINDOW w AS (PARTITION BY record_id ORDER BY ingested_at)
),
lines AS (
  SELECT record_id, changed_at, trim(unnest(regexp_split_to_array(later, '\r\n|\r|\n')), E' \t') AS line, 1 AS sign FROM steps WHERE number > 1
  UNION ALL
  SELECT record_id, changed_at, trim(unnest(regexp_split_to_array(earlier, '\r\n|\r|\n')), E' \t') AS line, -1 AS sign FROM steps WHERE number > 1
)
SELECT record_id, changed_at, line, CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(sign)) AS BIGINT) AS copies
FROM lines WHERE line <> '' GROUP BY record_id, changed_at, line HAVING sum(sign) <> 0
