-- uses: stage_course_changes
SELECT * FROM stage_course_changes
