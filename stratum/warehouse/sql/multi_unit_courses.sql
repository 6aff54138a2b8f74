WITH last AS (
  SELECT * FROM unit_courses WHERE CAST(load_ts AS DATE) = (SELECT max(CAST(load_ts AS DATE)) FROM unit_courses)
), objs AS (
  SELECT fak_id, CAST(json_extract(wp_list, '$.id') AS BIGINT) AS course_id
  FROM (SELECT fak_id, CASE WHEN json_valid(wp_list) THEN wp_list END AS wp_list FROM last)
  WHERE json_type(wp_list) = 'OBJECT' AND json_type(wp_list, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT course_id, count(*) AS listings, count(DISTINCT fak_id) AS units, list_sort(list_distinct(list(fak_id))) AS unit_ids
FROM objs GROUP BY course_id HAVING count(*) > 1
