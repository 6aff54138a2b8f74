-- uses: _responses
-- Plan-detail responses with key above 7290, versioned per plan id.
WITH snap AS (
  SELECT * FROM (
    SELECT r.*, CAST(json_extract(body, '$.id') AS BIGINT) AS id, CAST(fetched_at AS DATE) AS load,
           row_number() OVER (PARTITION BY CAST(json_extract(body, '$.id') AS BIGINT), CAST(fetched_at AS DATE)
                              ORDER BY fetched_at DESC, body DESC) AS rn
    FROM _responses r
    WHERE source = 'plan_detail_responses' AND reason = 'ok' AND key > 7290
  ) WHERE rn = 1
), vals AS (
  SELECT id, load, fetched_at,
         TRY_CAST(json_extract_string(body, '$.ap_isu_id') AS BIGINT) AS ap_isu_id,
         json_extract_string(body, '$.on_check') AS on_check,
         TRY_CAST(json_extract_string(body, '$.laboriousness') AS INTEGER) AS laboriousness,
         CASE WHEN json_type(body, '$.academic_plan_in_field_of_study') IS NULL
                OR json_type(body, '$.academic_plan_in_field_of_study') = 'NULL' THEN NULL
              ELSE CAST(json_extract(body, '$.academic_plan_in_field_of_study') AS VARCHAR) END AS arr
  FROM snap
), keyed AS (
  SELECT *, CAST(from_json(arr, '[{"ap_isu_id":"VARCHAR","year":"VARCHAR","qualification":"VARCHAR"}]') AS VARCHAR) AS arr_value
  FROM vals
), opened AS (
  SELECT * FROM (
    SELECT *, lag(load) OVER w AS prev_load,
           lag(ap_isu_id) OVER w AS p1, lag(on_check) OVER w AS p2,
           lag(laboriousness) OVER w AS p3, lag(arr_value) OVER w AS p4
    FROM keyed WINDOW w AS (PARTITION BY id ORDER BY load)
  )
  WHERE prev_load IS NULL OR ap_isu_id IS DISTINCT FROM p1 OR on_check IS DISTINCT FROM p2
     OR laboriousness IS DISTINCT FROM p3 OR arr_value IS DISTINCT FROM p4
)
SELECT id, ap_isu_id, on_check, laboriousness, arr AS academic_plan_in_field_of_study,
       fetched_at AS valid_from, load = max(load) OVER (PARTITION BY id) AS is_current
FROM opened
