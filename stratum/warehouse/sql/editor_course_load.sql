-- uses: mart_course_editors, mart_courses
SELECT e.editor_id, min(e.editor_name) AS editor_name, count(DISTINCT e.wp_id) AS courses,
       count(DISTINCT m.unit_id) AS units,
       (count(DISTINCT e.wp_id) FILTER (WHERE m.wp_status = 'одобрено'))::DOUBLE / nullif(count(DISTINCT e.wp_id), 0) AS approved_share
FROM mart_course_editors e LEFT JOIN (SELECT * FROM mart_courses WHERE wp_id IS NOT NULL) m ON m.wp_id = e.wp_id
WHERE e.editor_id IS NOT NULL GROUP BY e.editor_id
