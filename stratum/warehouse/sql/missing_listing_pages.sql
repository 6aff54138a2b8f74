-- uses: _good_pages
WITH expected AS (
  SELECT run_id, CAST(ceil(cnt / 10.0) AS INTEGER) AS pages FROM (
    SELECT run_id, cnt, row_number() OVER (PARTITION BY run_id ORDER BY page) AS rn FROM _good_pages
  ) WHERE rn = 1
), wanted AS (
  SELECT e.run_id, CAST(g.page AS INTEGER) AS page FROM expected e, generate_series(1, e.pages) g(page) WHERE e.pages > 0
)
SELECT run_id, page FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM _good_pages g WHERE g.run_id = w.run_id AND g.page = w.page)
UNION ALL
SELECT DISTINCT run_id, NULL::INTEGER FROM online_course_pages o
WHERE NOT EXISTS (SELECT 1 FROM expected e WHERE e.run_id = o.run_id)
