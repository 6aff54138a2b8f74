-- uses: stage_plan_details
SELECT d.ap_isu_id AS app_isu_id, d.on_check, d.laboriousness,
       TRY_CAST(json_extract_string(e.value, '$.year') AS INTEGER) AS year,
       json_extract_string(e.value, '$.qualification') AS qualification
FROM stage_plan_details d, json_each(d.academic_plan_in_field_of_study) e
WHERE d.is_current AND json_type(d.academic_plan_in_field_of_study) = 'ARRAY'
