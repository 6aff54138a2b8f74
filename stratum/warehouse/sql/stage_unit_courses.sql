-- Unit course lists versioned per unit: a group changes when its multiset of
-- (title, course object as a value) changes.
WITH good AS (
  SELECT fak_id, fak_title, wp_list, load_ts, CAST(load_ts AS DATE) AS load,
    CAST(from_json(j, '{"id":"VARCHAR","title":"VARCHAR","discipline_code":"VARCHAR","editors":[{"id":"VARCHAR","username":"VARCHAR","first_name":"VARCHAR","last_name":"VARCHAR","email":"VARCHAR","isu_number":"VARCHAR"}]}') AS VARCHAR) AS v
  FROM (SELECT *, CASE WHEN json_valid(wp_list) THEN wp_list END AS j FROM unit_courses)
  WHERE json_type(j) = 'OBJECT'
), grp AS (
  SELECT fak_id, load, max(load_ts) AS valid_from, list_sort(list(fak_title || chr(1) || v)) AS sig
  FROM good GROUP BY fak_id, load
), opened AS (
  SELECT * FROM (
    SELECT *, lag(load) OVER w AS pl, lag(sig) OVER w AS ps FROM grp WINDOW w AS (PARTITION BY fak_id ORDER BY load)
  ) WHERE pl IS NULL OR sig IS DISTINCT FROM ps
)
SELECT g.fak_id, g.fak_title, g.wp_list, o.valid_from,
       o.load = max(o.load) OVER (PARTITION BY o.fak_id) AS is_current
FROM good g JOIN opened o USING (fak_id, load)
