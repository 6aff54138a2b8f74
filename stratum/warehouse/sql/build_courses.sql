-- uses: _current_course_elements, _current_unit_objects, build_states
WITH variants AS (
  SELECT wp_id, discipline_code, description, status, max(update_ts) AS update_ts
  FROM _current_course_elements GROUP BY wp_id, discipline_code, description, status
)
SELECT v.wp_id, v.discipline_code, u.wp_title,
       CAST(s.id AS INTEGER) AS wp_status, u.fak_id AS unit_id, v.description AS wp_description, v.update_ts
FROM variants v
LEFT JOIN _current_unit_objects u ON u.discipline_code = v.discipline_code
LEFT JOIN build_states s ON v.status IS NOT NULL AND s.state_name =
     CASE v.status WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив' WHEN 'EX' THEN 'на экспертизе'
                   WHEN 'RE' THEN 'на доработке' ELSE 'в работе' END
