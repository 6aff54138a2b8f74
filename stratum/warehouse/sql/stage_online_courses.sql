-- uses: _responses
WITH pages AS (
  SELECT o.run_id, o.page, o.fetched_at, o.body FROM online_course_pages o
  JOIN (SELECT key, fetched_at, body FROM _responses WHERE source = 'online_course_pages' AND reason = 'ok') r
    ON r.key = o.page AND r.fetched_at = o.fetched_at AND r.body = o.body
  WHERE o.status = 200
), recs AS (
  SELECT p.run_id, p.page, p.fetched_at, e.value AS r FROM pages p, json_each(p.body, '$.results') e
), snap AS (
  SELECT *,
    CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.id') AS BIGINT) END AS id,
    json_extract_string(r, '$.title') AS title,
    CASE WHEN coalesce(json_type(r, '$.institution'), 'NULL') <> 'NULL' THEN CAST(json_extract(r, '$.institution') AS VARCHAR) END AS institution,
    CASE WHEN coalesce(json_type(r, '$.topic_with_online_course'), 'NULL') <> 'NULL' THEN CAST(json_extract(r, '$.topic_with_online_course') AS VARCHAR) END AS topics,
    CAST(fetched_at AS DATE) AS load
  FROM recs
), pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, load ORDER BY fetched_at DESC, run_id DESC, page DESC) AS rn FROM snap
  ) WHERE rn = 1
), keyed AS (
  SELECT *, CAST(from_json(institution, '{"title":"VARCHAR"}') AS VARCHAR) AS iv,
         CAST(from_json(topics, '[{"discipline_section":{"work_program":{"discipline_code":"VARCHAR","title":"VARCHAR"}}}]') AS VARCHAR) AS tv
  FROM pick
), opened AS (
  SELECT * FROM (
    SELECT *, lag(load) OVER w AS pl, lag(title) OVER w AS p1, lag(iv) OVER w AS p2, lag(tv) OVER w AS p3
    FROM keyed WINDOW w AS (PARTITION BY id ORDER BY load)
  ) WHERE pl IS NULL OR title IS DISTINCT FROM p1 OR iv IS DISTINCT FROM p2 OR tv IS DISTINCT FROM p3
)
SELECT id, institution, title, topics AS topic_with_online_course, fetched_at AS valid_from,
       load = max(load) OVER (PARTITION BY id) AS is_current
FROM opened
