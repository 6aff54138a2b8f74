WITH el AS (
  SELECT d.load_ts, e.value AS e
  FROM plan_docs d,
       json_each(CASE WHEN json_valid(d.wp_in_academic_plan) AND json_type(d.wp_in_academic_plan) = 'ARRAY'
                      THEN d.wp_in_academic_plan END) e
), snap AS (
  SELECT CAST(json_extract(e, '$.id') AS BIGINT) AS id,
         left(json_extract_string(e, '$.discipline_code'), 20) AS discipline_code,
         json_extract_string(e, '$.title') AS title, json_extract_string(e, '$.description') AS description,
         left(json_extract_string(e, '$.status'), 20) AS status, load_ts, CAST(load_ts AS DATE) AS load
  FROM el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
), pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, load ORDER BY load_ts DESC, status DESC NULLS LAST,
             description DESC NULLS LAST, title DESC NULLS LAST, discipline_code DESC NULLS LAST) AS rn
    FROM snap
  ) WHERE rn = 1
), a AS (SELECT id, discipline_code, title, description, status FROM pick WHERE load = (SELECT min(load) FROM pick)),
b AS (SELECT id, discipline_code, title, description, status FROM pick WHERE load = (SELECT max(load) FROM pick))
SELECT *, CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.id = a.id AND b.discipline_code IS NOT DISTINCT FROM a.discipline_code
                AND b.title IS NOT DISTINCT FROM a.title AND b.description IS NOT DISTINCT FROM a.description
                AND b.status IS NOT DISTINCT FROM a.status) THEN 'both' ELSE 'left_only' END AS side FROM a
UNION ALL
SELECT *, 'right_only' FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE b.id = a.id AND b.discipline_code IS NOT DISTINCT FROM a.discipline_code
                AND b.title IS NOT DISTINCT FROM a.title AND b.description IS NOT DISTINCT FROM a.description
                AND b.status IS NOT DISTINCT FROM a.status)
