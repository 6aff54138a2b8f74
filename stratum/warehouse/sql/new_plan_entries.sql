-- uses: _responses
WITH good AS (
  SELECT CAST(fetched_at AS DATE) AS day, body FROM (
    SELECT p.*, CASE WHEN json_valid(p.body) THEN p.body END AS j FROM plan_detail_responses p WHERE p.status = 200
  ) WHERE json_type(j) = 'OBJECT' AND json_extract(j, '$.detail') IS NULL
), entries AS (
  SELECT g.day, TRY_CAST(json_extract_string(e.value, '$.ap_isu_id') AS BIGINT) AS ap_isu_id,
         TRY_CAST(json_extract_string(e.value, '$.year') AS INTEGER) AS year,
         json_extract_string(e.value, '$.qualification') AS qualification
  FROM good g, json_each(CASE WHEN json_type(g.body, '$.academic_plan_in_field_of_study') = 'ARRAY'
                              THEN json_extract(g.body, '$.academic_plan_in_field_of_study') END) e
), d AS (SELECT max(day) AS today FROM good),
p AS (SELECT max(day) AS prev FROM good WHERE day < (SELECT today FROM d))
SELECT DISTINCT ap_isu_id, year, qualification FROM entries t
WHERE t.day = (SELECT today FROM d)
  AND NOT EXISTS (SELECT 1 FROM entries b WHERE b.day = (SELECT prev FROM p) AND b.ap_isu_id = t.ap_isu_id AND b.year = t.year)
