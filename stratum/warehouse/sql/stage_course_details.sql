-- uses: _responses
WITH good AS (
  SELECT *, json_extract_string(body, '$.discipline_code') AS code
  FROM _responses WHERE source = 'course_detail_responses' AND reason = 'ok'
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(json_extract(body, '$.id') AS BIGINT)
                                 ORDER BY fetched_at DESC, key DESC, body DESC) AS rn
    FROM good WHERE coalesce(length(code) <= 20, true)
  ) WHERE rn = 1
)
SELECT CAST(json_extract(body, '$.id') AS BIGINT) AS id, code AS discipline_code,
       json_extract_string(body, '$.title') AS title, json_extract_string(body, '$.description') AS description,
       CASE WHEN coalesce(json_type(body, '$.structural_unit'), 'NULL') <> 'NULL' THEN CAST(json_extract(body, '$.structural_unit') AS VARCHAR) END AS structural_unit,
       CASE WHEN coalesce(json_type(body, '$.prerequisites'), 'NULL') <> 'NULL' THEN CAST(json_extract(body, '$.prerequisites') AS VARCHAR) END AS prerequisites,
       CASE WHEN coalesce(json_type(body, '$.discipline_sections'), 'NULL') <> 'NULL' THEN CAST(json_extract(body, '$.discipline_sections') AS VARCHAR) END AS discipline_sections,
       CASE WHEN coalesce(json_type(body, '$.bibliographic_reference'), 'NULL') <> 'NULL' THEN CAST(json_extract(body, '$.bibliographic_reference') AS VARCHAR) END AS bibliographic_reference,
       CASE WHEN coalesce(json_type(body, '$.outcomes'), 'NULL') <> 'NULL' THEN CAST(json_extract(body, '$.outcomes') AS VARCHAR) END AS outcomes,
       CASE WHEN coalesce(json_type(body, '$.certification_evaluation_tools'), 'NULL') <> 'NULL' THEN CAST(json_extract(body, '$.certification_evaluation_tools') AS VARCHAR) END AS certification_evaluation_tools,
       json_extract_string(body, '$.expertise_status') AS expertise_status
FROM kept
