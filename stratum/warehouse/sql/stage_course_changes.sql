-- Course states per load from every valid plan-document row; logged on change.
WITH el AS (
  SELECT d.load_ts, e.value AS e
  FROM plan_docs d,
       json_each(CASE WHEN json_valid(d.wp_in_academic_plan) AND json_type(d.wp_in_academic_plan) = 'ARRAY'
                      THEN d.wp_in_academic_plan END) e
), snap AS (
  SELECT CAST(json_extract(e, '$.id') AS BIGINT) AS id,
         left(json_extract_string(e, '$.discipline_code'), 20) AS discipline_code,
         json_extract_string(e, '$.title') AS title,
         json_extract_string(e, '$.description') AS description,
         left(json_extract_string(e, '$.status'), 20) AS status,
         load_ts AS update_ts, CAST(load_ts AS DATE) AS load
  FROM el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
), pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, load ORDER BY update_ts DESC, status DESC NULLS LAST,
             description DESC NULLS LAST, title DESC NULLS LAST, discipline_code DESC NULLS LAST) AS rn
    FROM snap
  ) WHERE rn = 1
)
SELECT id, discipline_code, title, description, status, update_ts FROM (
  SELECT *, lag(load) OVER w AS pl, lag(discipline_code) OVER w AS p1, lag(title) OVER w AS p2,
         lag(description) OVER w AS p3, lag(status) OVER w AS p4
  FROM pick WINDOW w AS (PARTITION BY id ORDER BY load)
) WHERE pl IS NULL OR discipline_code IS DISTINCT FROM p1 OR title IS DISTINCT FROM p2
     OR description IS DISTINCT FROM p3 OR status IS DISTINCT FROM p4
