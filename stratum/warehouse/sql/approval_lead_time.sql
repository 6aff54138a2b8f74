-- uses: stage_course_changes, mart_courses
WITH ex AS (SELECT id, min(update_ts) AS t_ex FROM stage_course_changes WHERE status = 'EX' GROUP BY id),
ac AS (
  SELECT c.id, min(c.update_ts) AS t_ac, any_value(ex.t_ex) AS t_ex
  FROM stage_course_changes c JOIN ex USING (id) WHERE c.status = 'AC' AND c.update_ts > ex.t_ex GROUP BY c.id
)
SELECT m.unit_id, count(*) AS courses,
       avg(epoch_us(t_ac) - epoch_us(t_ex)) / 1e6 AS avg_seconds,
       CAST(max(epoch_us(t_ac) - epoch_us(t_ex)) AS DOUBLE) / 1e6 AS max_seconds
FROM ac LEFT JOIN (SELECT wp_id, unit_id FROM mart_courses WHERE wp_id IS NOT NULL) m ON m.wp_id = ac.id
GROUP BY m.unit_id
