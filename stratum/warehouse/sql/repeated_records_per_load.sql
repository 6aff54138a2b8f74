WITH t AS (
  SELECT 'plan_docs' AS source, CAST(load_ts AS DATE) AS day, id, md5(CAST(p AS VARCHAR)) AS r FROM plan_docs p
  UNION ALL SELECT 'practices', CAST(load_ts AS DATE), id, md5(CAST(p AS VARCHAR)) FROM practices p
  UNION ALL SELECT 'assessments', CAST(load_ts AS DATE), id, md5(CAST(p AS VARCHAR)) FROM assessments p
)
SELECT source, day, count(*) AS records, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT id FROM t t2 WHERE t2.source = t.source AND t2.day = t.day GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT r) AS exact_repeats
FROM t GROUP BY source, day
