WITH keys AS (SELECT DISTINCT id AS key FROM plan_docs WHERE id IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.key ORDER BY fetched_at DESC NULLS LAST, status DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM plan_detail_responses r WHERE r.key IN (SELECT key FROM keys)
  ) WHERE rn = 1
)
SELECT k.key, l.fetched_at, l.status, l.body FROM keys k LEFT JOIN latest l USING (key)
