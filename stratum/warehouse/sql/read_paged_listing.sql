-- uses: _good_pages
WITH expected AS (
  SELECT run_id, CAST(ceil(cnt / 10.0) AS INTEGER) AS pages FROM (
    SELECT run_id, cnt, row_number() OVER (PARTITION BY run_id ORDER BY page) AS rn FROM _good_pages
  ) WHERE rn = 1
)
SELECT DISTINCT g.run_id, g.page, g.fetched_at, CAST(e.key AS INTEGER) + 1 AS position,
       TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) AS record_id, CAST(e.value AS VARCHAR) AS record
FROM _good_pages g JOIN expected x USING (run_id), json_each(g.body, '$.results') e
WHERE g.page <= x.pages
