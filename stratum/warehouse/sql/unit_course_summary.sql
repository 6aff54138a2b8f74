-- uses: mart_courses, build_courses, build_course_editors
WITH described AS (
  SELECT wp_id, filled FROM (
    SELECT wp_id, coalesce(wp_description <> '', false) AS filled,
           row_number() OVER (PARTITION BY wp_id ORDER BY update_ts DESC, coalesce(wp_description <> '', false) DESC) AS rn
    FROM build_courses
  ) WHERE rn = 1
), eds AS (
  SELECT m.unit_id, m.unit_title, count(DISTINCT b.editor_id) AS editors
  FROM (SELECT DISTINCT unit_id, unit_title, wp_id FROM mart_courses WHERE wp_id IS NOT NULL) m
  JOIN build_course_editors b ON b.wp_id = m.wp_id AND b.editor_id IS NOT NULL
  GROUP BY ALL
)
SELECT c.unit_id, c.unit_title, count(DISTINCT c.wp_id) AS courses,
       count(DISTINCT c.wp_id) FILTER (WHERE c.wp_status = 'одобрено') AS approved,
       count(DISTINCT c.wp_id) FILTER (WHERE d.filled) AS described,
       coalesce(any_value(e.editors), 0) AS editors
FROM mart_courses c LEFT JOIN described d ON d.wp_id = c.wp_id
LEFT JOIN eds e ON e.unit_id IS NOT DISTINCT FROM c.unit_id AND e.unit_title IS NOT DISTINCT FROM c.unit_title
GROUP BY c.unit_id, c.unit_title
