-- Integer external plan ids named in valid plan arrays of any plan-document row.
SELECT DISTINCT CAST(json_extract(e.value, '$.ap_isu_id') AS BIGINT) AS ap_isu_id
FROM plan_docs d,
     json_each(CASE WHEN json_valid(d.academic_plan_in_field_of_study)
                     AND json_type(d.academic_plan_in_field_of_study) = 'ARRAY'
                    THEN d.academic_plan_in_field_of_study END) e
WHERE json_type(e.value) = 'OBJECT' AND json_type(e.value, '$.ap_isu_id') IN ('BIGINT', 'UBIGINT')
