-- uses: build_plans, build_course_plans, latest_course_state
WITH taught AS (
  SELECT DISTINCT p.year, b.wp_id FROM build_plans p JOIN build_course_plans b ON b.up_id = p.app_isu_id WHERE b.wp_id IS NOT NULL
), counted AS (
  SELECT CAST(y.year AS INTEGER) AS year,
         (SELECT count(*) FROM build_plans p WHERE p.year = y.year) AS plans,
         (SELECT avg(CASE WHEN on_check = 'verified' THEN 1.0 ELSE 0 END) FROM build_plans p WHERE p.year = y.year) AS verified_share,
         (SELECT count(*) FROM build_plans p WHERE p.year = y.year AND coalesce((qualification, laboriousness) NOT IN (('bachelor', 240), ('master', 120)), true)) AS wrong_workloads,
         (SELECT count(*) FROM taught t WHERE t.year = y.year) AS courses,
         (SELECT count(*) FROM taught t JOIN latest_course_state s ON s.id = t.wp_id WHERE t.year = y.year AND s.status = 'AC') AS approved,
         (SELECT count(*) FROM taught t JOIN latest_course_state s ON s.id = t.wp_id WHERE t.year = y.year AND s.description <> '') AS described
  FROM (VALUES (2023), (2024)) y(year)
)
SELECT year, plans, verified_share, wrong_workloads, wrong_workloads / nullif(plans, 0) AS wrong_workload_share,
       courses, approved / nullif(courses, 0) AS approved_share, described / nullif(courses, 0) AS described_share
FROM counted
