-- uses: _current_course_elements
SELECT CAST(row_number() OVER (ORDER BY documents DESC, id) AS INTEGER) AS rank, id, title, documents FROM (
  SELECT wp_id AS id, min(title) AS title, count(DISTINCT doc_id) AS documents
  FROM _current_course_elements WHERE wp_id IS NOT NULL GROUP BY wp_id
  ORDER BY documents DESC, id LIMIT 20
)
