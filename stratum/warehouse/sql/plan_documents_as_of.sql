-- uses: validity_intervals, stage_plan_documents
SELECT s.id, s.academic_plan_in_field_of_study, s.wp_in_academic_plan, s.valid_from
FROM stage_plan_documents s JOIN validity_intervals v USING (id, valid_from)
WHERE v.valid_from <= (SELECT max(valid_from) FROM stage_plan_documents)
  AND (v.valid_to IS NULL OR v.valid_to > (SELECT max(valid_from) FROM stage_plan_documents))
