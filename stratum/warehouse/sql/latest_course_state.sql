-- uses: stage_course_changes
SELECT id, discipline_code, title, description, status, update_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC) AS rn FROM stage_course_changes
) WHERE rn = 1
