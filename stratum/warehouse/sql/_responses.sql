-- Every landed response of the four per-key logs and the listing pages,
-- with the first reason it cannot be used ('ok' when it can).
SELECT source, key, fetched_at, status, body,
  CASE
    WHEN body IS NULL THEN 'request_failed'
    WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
    WHEN regexp_matches(body, '^\s*$') THEN 'empty'
    WHEN NOT json_valid(body) THEN 'not_json'
    WHEN jtype = 'OBJECT' AND json_extract(jbody, '$.detail') IS NOT NULL THEN 'not_found'
    WHEN source = 'online_course_pages'
      AND NOT (jtype = 'OBJECT' AND coalesce(json_type(jbody, '$.results') = 'ARRAY', false)) THEN 'no_id'
    WHEN source <> 'online_course_pages'
      AND NOT (jtype = 'OBJECT' AND coalesce(json_type(jbody, '$.id') IN ('BIGINT', 'UBIGINT'), false)) THEN 'no_id'
    ELSE 'ok'
  END AS reason
FROM (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody,
         CASE WHEN json_valid(body) THEN json_type(body) END AS jtype
  FROM (
    SELECT 'plan_detail_responses' AS source, key, fetched_at, status, body FROM plan_detail_responses
    UNION ALL SELECT 'course_detail_responses', key, fetched_at, status, body FROM course_detail_responses
    UNION ALL SELECT 'markup_responses', key, fetched_at, status, body FROM markup_responses
    UNION ALL SELECT 'by_year_responses', key, fetched_at, status, body FROM by_year_responses
    UNION ALL SELECT 'online_course_pages', CAST(page AS BIGINT), fetched_at, status, body FROM online_course_pages
  )
)
