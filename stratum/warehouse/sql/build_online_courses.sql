-- uses: stage_online_courses
SELECT DISTINCT s.id, s.title, json_extract_string(s.institution, '$.title') AS institution,
       CAST(regexp_extract(json_extract_string(t.value, '$.discipline_section.work_program.discipline_code'), '[0-9]{1,6}') AS INTEGER) AS discipline_code
FROM stage_online_courses s,
     json_each(CASE WHEN json_type(s.topic_with_online_course) = 'ARRAY' THEN s.topic_with_online_course END) t
WHERE s.is_current
