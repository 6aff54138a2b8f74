-- uses: build_courses, build_units, build_states
WITH j AS (
  SELECT c.wp_id, c.discipline_code, c.wp_title, c.unit_id, u.unit_title, s.state_name AS wp_status
  FROM build_courses c LEFT JOIN build_units u ON u.id = c.unit_id LEFT JOIN build_states s ON s.id = c.wp_status
)
SELECT wp_id, discipline_code, wp_title, unit_id, unit_title, wp_status FROM (
  SELECT *, row_number() OVER (PARTITION BY wp_id ORDER BY discipline_code NULLS LAST, wp_title NULLS LAST,
           unit_id NULLS LAST, unit_title NULLS LAST, wp_status NULLS LAST) AS rn
  FROM j WHERE wp_id IS NOT NULL
) WHERE rn = 1
UNION ALL SELECT * FROM j WHERE wp_id IS NULL
