-- Listing pages with status 200 and a JSON object holding an integer count and an array results.
SELECT run_id, page, fetched_at, body, CAST(json_extract(body, '$.count') AS BIGINT) AS cnt FROM (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM online_course_pages WHERE status = 200
) WHERE json_type(j) = 'OBJECT' AND json_extract(j, '$.detail') IS NULL
    AND json_type(j, '$.count') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.results') = 'ARRAY'
