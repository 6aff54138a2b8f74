-- uses: stage_unit_courses
SELECT fak_id, fak_title, wp_list,
       CASE WHEN json_type(wp_list, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(wp_list, '$.id') AS BIGINT) END AS wp_id,
       json_extract_string(wp_list, '$.title') AS wp_title,
       json_extract_string(wp_list, '$.discipline_code') AS discipline_code
FROM stage_unit_courses WHERE is_current
