-- uses: stage_plan_documents
WITH numbered AS (
  SELECT id, valid_from, wp_in_academic_plan AS courses, row_number() OVER (PARTITION BY id ORDER BY valid_from) AS n
  FROM stage_plan_documents
), listed AS (
  SELECT d.id, d.n, CAST(json_extract(e.value, '$.id') AS BIGINT) AS course_id,
         list_sort(list(DISTINCT to_json([json_extract_string(e.value, '$.discipline_code'), json_extract_string(e.value, '$.title'),
                                          json_extract_string(e.value, '$.description'), json_extract_string(e.value, '$.status')])::VARCHAR)) AS contents
  FROM numbered d, json_each(CASE WHEN json_type(d.courses) = 'ARRAY' THEN d.courses END) e
  WHERE json_type(e.value, '$.id') IN ('BIGINT', 'UBIGINT')
  GROUP BY ALL
), compared AS (
  SELECT coalesce(b.id, a.id) AS id, coalesce(b.n, a.n + 1) AS n, coalesce(b.course_id, a.course_id) AS course_id,
         CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' WHEN a.contents <> b.contents THEN 'edited' END AS change
  FROM listed a FULL JOIN listed b ON b.id = a.id AND b.n = a.n + 1 AND b.course_id = a.course_id
)
SELECT c.id, v.valid_from, c.course_id, c.change
FROM compared c JOIN numbered v ON v.id = c.id AND v.n = c.n
WHERE c.n > 1 AND c.change IS NOT NULL
