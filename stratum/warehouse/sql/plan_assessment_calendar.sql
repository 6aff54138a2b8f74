-- uses: stage_evaluation_tools, build_course_plans
SELECT p.up_id, t.semester, t.deadline AS week, count(*) AS assessments,
       count(*) FILTER (t.check_point) AS check_points, count(DISTINCT t.wp_id) AS courses
FROM stage_evaluation_tools t
JOIN (SELECT DISTINCT up_id, wp_id FROM build_course_plans WHERE up_id IS NOT NULL) p ON p.wp_id = t.wp_id
GROUP BY ALL
