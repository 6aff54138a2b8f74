-- uses: stage_plan_documents
WITH cur AS (SELECT * FROM stage_plan_documents WHERE is_current),
c AS (
  SELECT d.id AS doc, CAST(e.key AS INTEGER) AS pos,
         CASE WHEN json_type(e.value) = 'OBJECT' AND json_type(e.value, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(e.value, '$.id') AS BIGINT) END AS wp_id
  FROM cur d, json_each(CASE WHEN json_type(d.wp_in_academic_plan) = 'ARRAY' THEN d.wp_in_academic_plan END) e
), p AS (
  SELECT d.id AS doc,
         CASE WHEN json_type(e.value) = 'OBJECT' AND json_type(e.value, '$.ap_isu_id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(e.value, '$.ap_isu_id') AS BIGINT) END AS up_id
  FROM cur d, json_each(CASE WHEN json_type(d.academic_plan_in_field_of_study) = 'ARRAY' THEN d.academic_plan_in_field_of_study END) e
), sizes AS (
  SELECT cur.id AS doc, (SELECT count(*) FROM c WHERE c.doc = cur.id) AS nc, (SELECT count(*) FROM p WHERE p.doc = cur.id) AS np FROM cur
), padded AS (
  SELECT doc, wp_id FROM c
  UNION ALL
  SELECT s.doc, NULL::BIGINT FROM sizes s, range(0, greatest(0, s.np - s.nc)) r
)
SELECT padded.wp_id, p.up_id FROM padded JOIN p USING (doc)
