-- uses: stage_plan_documents, _responses
-- Courses listed by a plan-document version newer than their latest usable
-- detail response, or with no usable response at all.
WITH carried AS (
  SELECT wp_id, max(valid_from) AS carried_since FROM (
    SELECT d.valid_from,
           CASE WHEN json_type(e.value, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e.value, '$.id') AS BIGINT) END AS wp_id
    FROM stage_plan_documents d,
         json_each(CASE WHEN json_type(d.wp_in_academic_plan) = 'ARRAY' THEN d.wp_in_academic_plan END) e
    WHERE json_type(e.value) = 'OBJECT'
  ) WHERE wp_id IS NOT NULL
  GROUP BY wp_id
), fetched AS (
  SELECT CAST(json_extract(body, '$.id') AS BIGINT) AS wp_id, max(fetched_at) AS detail_fetched_at
  FROM _responses
  WHERE source = 'course_detail_responses' AND reason = 'ok'
    AND coalesce(length(json_extract_string(body, '$.discipline_code')) <= 20, true)
  GROUP BY 1
)
SELECT c.wp_id, c.carried_since, f.detail_fetched_at
FROM carried c LEFT JOIN fetched f USING (wp_id)
WHERE f.detail_fetched_at IS NULL OR f.detail_fetched_at < c.carried_since
