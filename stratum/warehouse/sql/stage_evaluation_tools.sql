SELECT id, type, name, description, check_point, deadline, semester, min, max,
       descipline_sections, evaluation_criteria, wp_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_ts DESC, page DESC, name DESC NULLS LAST,
           type DESC NULLS LAST, description DESC NULLS LAST, check_point DESC NULLS LAST, deadline DESC NULLS LAST,
           semester DESC NULLS LAST, min DESC NULLS LAST, max DESC NULLS LAST, descipline_sections DESC NULLS LAST,
           evaluation_criteria DESC NULLS LAST, wp_id DESC NULLS LAST) AS rn
  FROM assessments
) WHERE rn = 1
