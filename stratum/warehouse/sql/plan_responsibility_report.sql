-- uses: mart_plans, build_course_plans, mart_courses, mart_course_editors, stage_plan_descriptions
WITH pairs AS (
  SELECT DISTINCT up_id, wp_id FROM build_course_plans WHERE up_id IS NOT NULL AND wp_id IS NOT NULL
)
SELECT DISTINCT p.year, p.qualification AS education_level, p.app_isu_id AS edu_program_id, p.laboriousness,
       CASE WHEN p.on_check = 'verified' THEN 1 ELSE 0 END AS approved,
       CASE WHEN (p.qualification = 'bachelor' AND p.laboriousness = 240)
              OR (p.qualification = 'master' AND p.laboriousness = 120) THEN 0 ELSE 1 END AS incorrect_laboriousness,
       (SELECT max(faculty_name) FROM stage_plan_descriptions d WHERE d.id = p.app_isu_id) AS edu_program_unit,
       (SELECT count(*) FROM pairs c WHERE c.up_id = p.app_isu_id) AS courses,
       (SELECT string_agg(DISTINCT m.unit_title, ', ' ORDER BY m.unit_title)
        FROM pairs c JOIN mart_courses m USING (wp_id) WHERE c.up_id = p.app_isu_id) AS discipline_units,
       (SELECT string_agg(editor_name, ', ' ORDER BY editor_name)
        FROM (SELECT DISTINCT e.editor_id, e.editor_name FROM pairs c JOIN mart_course_editors e USING (wp_id)
              WHERE c.up_id = p.app_isu_id AND e.editor_id IS NOT NULL)) AS editor_names
FROM mart_plans p
WHERE p.app_isu_id IS NOT NULL
