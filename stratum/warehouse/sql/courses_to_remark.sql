-- uses: build_markup, build_course_plans, build_plans, build_courses, build_states
SELECT DISTINCT discipline_code FROM build_markup m
WHERE (m.prerequisites = '[]' OR m.outcomes = '[]')
  AND m.id IN (SELECT wp_id FROM build_course_plans WHERE up_id IN (SELECT app_isu_id FROM build_plans WHERE year = 2022))
  AND m.id NOT IN (SELECT wp_id FROM build_courses WHERE wp_status IN (SELECT id FROM build_states WHERE cop_state = 'AC'))
