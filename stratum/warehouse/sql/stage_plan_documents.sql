-- Plan documents versioned per id over the daily loads; arrays compared as values.
WITH recs AS (
  SELECT *, CAST(load_ts AS DATE) AS load FROM plan_docs
  WHERE (academic_plan_in_field_of_study IS NULL OR json_valid(academic_plan_in_field_of_study))
    AND (wp_in_academic_plan IS NULL OR json_valid(wp_in_academic_plan))
), snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, load ORDER BY load_ts DESC,
             wp_in_academic_plan DESC NULLS LAST, academic_plan_in_field_of_study DESC NULLS LAST) AS rn
    FROM recs
  ) WHERE rn = 1
), keyed AS (
  SELECT *,
    CAST(from_json(academic_plan_in_field_of_study, '[{"ap_isu_id":"VARCHAR","title":"VARCHAR"}]') AS VARCHAR) AS ap_v,
    CAST(from_json(wp_in_academic_plan,
      '[{"id":"VARCHAR","discipline_code":"VARCHAR","title":"VARCHAR","description":"VARCHAR","status":"VARCHAR"}]') AS VARCHAR) AS wp_v
  FROM snap
), opened AS (
  SELECT * FROM (
    SELECT *, lag(load) OVER w AS pl, lag(ap_v) OVER w AS pa, lag(wp_v) OVER w AS pw
    FROM keyed WINDOW w AS (PARTITION BY id ORDER BY load)
  ) WHERE pl IS NULL OR ap_v IS DISTINCT FROM pa OR wp_v IS DISTINCT FROM pw
)
SELECT id, academic_plan_in_field_of_study, wp_in_academic_plan, load_ts AS update_ts, load_ts AS valid_from,
       load = max(load) OVER (PARTITION BY id) AS is_current
FROM opened
