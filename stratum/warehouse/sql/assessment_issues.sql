-- uses: stage_evaluation_tools, stage_course_details
WITH t AS (
  SELECT e.*, (SELECT count(*) FROM stage_course_details d WHERE d.id = e.wp_id) > 0 AS known FROM stage_evaluation_tools e
)
SELECT id, 'min_above_max' AS issue, wp_id FROM t WHERE min IS NOT NULL AND max IS NOT NULL AND min > max
UNION ALL SELECT id, 'missing_bound', wp_id FROM t WHERE min IS NULL OR max IS NULL
UNION ALL SELECT id, 'unknown_course', wp_id FROM t WHERE NOT known
UNION ALL SELECT id, 'no_semester', wp_id FROM t WHERE semester IS NULL
