-- uses: _current_editor_elements
SELECT wp_id, editor_id FROM _current_editor_elements
