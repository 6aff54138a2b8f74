-- uses: stage_unit_courses
-- (course, editor) pairs that appear in or vanish from a unit's list between
-- consecutive versions of that unit.
WITH pairs AS (
  SELECT DISTINCT fak_id, valid_from, wp_id, editor_id FROM (
    SELECT s.fak_id, s.valid_from,
      CASE WHEN json_type(s.wp_list, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(s.wp_list, '$.id') AS BIGINT) END AS wp_id,
      CASE WHEN json_type(e.value) = 'OBJECT' THEN TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) END AS editor_id
    FROM stage_unit_courses s,
         json_each(CASE WHEN json_type(s.wp_list, '$.editors') = 'ARRAY' THEN json_extract(s.wp_list, '$.editors') END) e
  ) WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL
), chain AS (
  SELECT fak_id, valid_from,
         lag(valid_from) OVER w AS prev_from, lead(valid_from) OVER w AS next_from
  FROM (SELECT DISTINCT fak_id, valid_from FROM stage_unit_courses)
  WINDOW w AS (PARTITION BY fak_id ORDER BY valid_from)
)
SELECT p.fak_id, p.valid_from AS changed_at, p.wp_id, p.editor_id, 'added' AS change
FROM pairs p JOIN chain c ON c.fak_id = p.fak_id AND c.valid_from = p.valid_from
WHERE c.prev_from IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.fak_id = p.fak_id AND q.valid_from = c.prev_from
                  AND q.wp_id = p.wp_id AND q.editor_id = p.editor_id)
UNION ALL
SELECT p.fak_id, c.next_from AS changed_at, p.wp_id, p.editor_id, 'removed' AS change
FROM pairs p JOIN chain c ON c.fak_id = p.fak_id AND c.valid_from = p.valid_from
WHERE c.next_from IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.fak_id = p.fak_id AND q.valid_from = c.next_from
                  AND q.wp_id = p.wp_id AND q.editor_id = p.editor_id)
