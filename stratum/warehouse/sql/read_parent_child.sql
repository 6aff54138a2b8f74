SELECT r.key, r.fetched_at,
       TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract_string(body, '$.ap_isu_id') AS BIGINT) AS ap_isu_id,
       json_extract_string(body, '$.title') AS title,
       TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) AS course_id,
       json_extract_string(e.value, '$.discipline_code') AS discipline_code,
       json_extract_string(e.value, '$.title') AS course_title,
       json_extract_string(e.value, '$.year') AS year,
       TRY_CAST(json_extract_string(e.value, '$.semester') AS INTEGER) AS semester,
       TRY_CAST(json_extract_string(e.value, '$.zuns') AS INTEGER) AS zuns
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM by_year_responses WHERE status = 200) r,
     json_each(CASE WHEN json_type(r.j, '$.work_programs') = 'ARRAY' THEN json_extract(r.j, '$.work_programs') END) e
WHERE json_type(r.j) = 'OBJECT' AND json_extract(r.j, '$.detail') IS NULL
