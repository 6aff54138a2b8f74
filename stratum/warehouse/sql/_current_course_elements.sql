-- uses: stage_plan_documents
-- Course objects of the current plan documents.
SELECT d.id AS doc_id, d.update_ts, CAST(e.key AS INTEGER) AS pos,
       CASE WHEN json_type(e.value, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e.value, '$.id') AS BIGINT) END AS wp_id,
       json_extract_string(e.value, '$.discipline_code') AS discipline_code,
       json_extract_string(e.value, '$.title') AS title,
       json_extract_string(e.value, '$.description') AS description,
       json_extract_string(e.value, '$.status') AS status
FROM stage_plan_documents d,
     json_each(CASE WHEN json_type(d.wp_in_academic_plan) = 'ARRAY' THEN d.wp_in_academic_plan END) e
WHERE d.is_current AND json_type(e.value) = 'OBJECT'
