WITH f AS (
  SELECT CAST(regexp_extract(file_name, '^([0-9]+)(_old)?\.json$', 1) AS BIGINT) AS n,
         regexp_extract(file_name, '^([0-9]+)(_old)?\.json$', 2) = '_old' AS is_old,
         json_extract(content, '$.result[0]') AS r
  FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS c2 FROM plan_files) p
  WHERE regexp_matches(file_name, '^([0-9]+)(_old)?\.json$') AND json_type(c2) = 'OBJECT'
    AND json_type(c2, '$.result') = 'ARRAY' AND json_array_length(c2, '$.result') > 0
), pairs AS (
  SELECT o.n, o.r AS ro, c.r AS rc FROM f o JOIN f c ON o.n = c.n AND o.is_old AND NOT c.is_old
), fields AS (
  SELECT n, 'selection_year' AS field, json_extract_string(ro, '$.selection_year') AS old_value, json_extract_string(rc, '$.selection_year') AS new_value FROM pairs
  UNION ALL SELECT n, 'training_period', json_extract_string(ro, '$.training_period'), json_extract_string(rc, '$.training_period') FROM pairs
  UNION ALL SELECT n, 'faculty_name', json_extract_string(ro, '$.faculty_name'), json_extract_string(rc, '$.faculty_name') FROM pairs
)
SELECT n AS ap_isu_id, field, old_value, new_value FROM fields WHERE old_value IS DISTINCT FROM new_value
