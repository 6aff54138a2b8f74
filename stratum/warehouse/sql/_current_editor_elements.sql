-- uses: _current_unit_objects
SELECT o.wp_id,
       CASE WHEN json_type(e.value) = 'OBJECT' THEN TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) END AS editor_id,
       json_extract_string(e.value, '$.username') AS username,
       json_extract_string(e.value, '$.first_name') AS first_name,
       json_extract_string(e.value, '$.last_name') AS last_name,
       json_extract_string(e.value, '$.email') AS email,
       json_extract_string(e.value, '$.isu_number') AS isu_number
FROM _current_unit_objects o,
     json_each(CASE WHEN json_type(o.wp_list, '$.editors') = 'ARRAY' THEN json_extract(o.wp_list, '$.editors') END) e
