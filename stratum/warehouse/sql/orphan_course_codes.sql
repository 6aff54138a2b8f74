-- uses: build_courses, _current_course_elements, _current_unit_objects
WITH orphans AS (
  SELECT DISTINCT wp_id, discipline_code FROM build_courses c
  WHERE NOT EXISTS (SELECT 1 FROM _current_unit_objects u WHERE u.discipline_code = c.discipline_code)
)
SELECT o.wp_id, o.discipline_code, count(DISTINCT e.doc_id) AS plans
FROM orphans o LEFT JOIN _current_course_elements e
  ON e.wp_id IS NOT DISTINCT FROM o.wp_id AND e.discipline_code IS NOT DISTINCT FROM o.discipline_code
GROUP BY o.wp_id, o.discipline_code
