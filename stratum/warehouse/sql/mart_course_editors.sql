-- uses: build_course_editors, build_editors
WITH named AS (
  SELECT b.wp_id, b.editor_id, coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS editor_name
  FROM build_course_editors b LEFT JOIN build_editors e ON e.id = b.editor_id
)
SELECT wp_id, editor_id, min(editor_name) AS editor_name FROM named
WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL GROUP BY wp_id, editor_id
UNION ALL SELECT * FROM named WHERE wp_id IS NULL OR editor_id IS NULL
