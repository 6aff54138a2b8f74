-- uses: _current_editor_elements
SELECT DISTINCT editor_id, column_name, value, CAST(length(value) AS INTEGER) AS length FROM (
  SELECT editor_id, 'username' AS column_name, username AS value, 50 AS lim FROM _current_editor_elements
  UNION ALL SELECT editor_id, 'first_name', first_name, 50 FROM _current_editor_elements
  UNION ALL SELECT editor_id, 'last_name', last_name, 50 FROM _current_editor_elements
  UNION ALL SELECT editor_id, 'email', email, 50 FROM _current_editor_elements
  UNION ALL SELECT editor_id, 'isu_number', isu_number, 6 FROM _current_editor_elements
) WHERE length(value) > lim
