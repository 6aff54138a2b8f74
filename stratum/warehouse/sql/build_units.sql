-- uses: stage_unit_courses, stage_plan_descriptions
WITH units AS (SELECT DISTINCT fak_id, fak_title FROM stage_unit_courses WHERE is_current),
fac AS (
  SELECT DISTINCT faculty_name, TRY_CAST(faculty_id AS BIGINT) AS faculty_id
  FROM stage_plan_descriptions WHERE TRY_CAST(faculty_id AS BIGINT) IS NOT NULL
)
SELECT u.fak_id AS id, min(u.fak_title) AS unit_title, min(f.faculty_id) AS faculty_id
FROM units u LEFT JOIN fac f ON f.faculty_name = u.fak_title
GROUP BY u.fak_id
