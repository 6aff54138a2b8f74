-- uses: _current_course_elements, stage_markup
SELECT DISTINCT CAST(discipline_code AS BIGINT) AS discipline_code FROM _current_course_elements
WHERE regexp_matches(discipline_code, '^[+-]?[0-9]+$') AND TRY_CAST(discipline_code AS BIGINT) IS NOT NULL
  AND ((SELECT max(discipline_code) FROM stage_markup) IS NULL
       OR CAST(discipline_code AS BIGINT) > (SELECT max(discipline_code) FROM stage_markup))
