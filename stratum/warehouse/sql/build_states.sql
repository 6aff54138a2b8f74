-- uses: _current_course_elements
WITH codes AS (
  SELECT DISTINCT status AS cop_state FROM _current_course_elements
), labelled AS (
  SELECT cop_state,
         CASE cop_state WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив' WHEN 'EX' THEN 'на экспертизе'
                        WHEN 'RE' THEN 'на доработке' ELSE 'в работе' END AS state_name
  FROM codes WHERE cop_state IS NULL OR length(cop_state) <= 2
), per AS (
  SELECT state_name, min(cop_state) AS cop_state FROM labelled GROUP BY state_name
)
SELECT CAST(row_number() OVER (ORDER BY state_name) AS INTEGER) AS id, cop_state, state_name FROM per
