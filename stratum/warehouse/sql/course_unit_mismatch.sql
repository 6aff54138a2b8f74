-- uses: stage_course_details, _current_unit_objects
WITH listed AS (
  SELECT wp_id AS id, list_sort(list_distinct(list(fak_id))) AS listed_units
  FROM _current_unit_objects WHERE wp_id IS NOT NULL GROUP BY wp_id
), d AS (
  SELECT id, TRY_CAST(json_extract_string(structural_unit, '$.id') AS BIGINT) AS detail_unit FROM stage_course_details
)
SELECT d.id, d.detail_unit, l.listed_units FROM d JOIN listed l USING (id)
WHERE d.detail_unit IS NULL OR NOT list_contains(l.listed_units, d.detail_unit)
