-- uses: build_course_plans, mart_courses
SELECT b.up_id, count(DISTINCT b.wp_id) AS courses,
       (count(DISTINCT b.wp_id) FILTER (WHERE m.wp_status = 'одобрено'))::DOUBLE / nullif(count(DISTINCT b.wp_id), 0) AS approved_share,
       (count(DISTINCT b.wp_id) FILTER (WHERE m.unit_id IS NOT NULL))::DOUBLE / nullif(count(DISTINCT b.wp_id), 0) AS coded_share
FROM build_course_plans b LEFT JOIN (SELECT * FROM mart_courses WHERE wp_id IS NOT NULL) m ON m.wp_id = b.wp_id
WHERE b.up_id IS NOT NULL GROUP BY b.up_id
