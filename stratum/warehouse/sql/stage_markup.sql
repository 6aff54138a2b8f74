-- uses: _responses
SELECT id, title, discipline_code, prerequisites, outcomes FROM (
  SELECT CAST(json_extract(body, '$.id') AS BIGINT) AS id,
         json_extract_string(body, '$.title') AS title,
         TRY_CAST(json_extract_string(body, '$.discipline_code') AS BIGINT) AS discipline_code,
         CASE WHEN coalesce(json_type(body, '$.prerequisites'), 'NULL') = 'NULL' THEN NULL
              ELSE CAST(json_extract(body, '$.prerequisites') AS VARCHAR) END AS prerequisites,
         CASE WHEN coalesce(json_type(body, '$.outcomes'), 'NULL') = 'NULL' THEN NULL
              ELSE CAST(json_extract(body, '$.outcomes') AS VARCHAR) END AS outcomes,
         row_number() OVER (PARTITION BY CAST(json_extract(body, '$.id') AS BIGINT)
                            ORDER BY fetched_at DESC, key DESC, body DESC) AS rn
  FROM _responses WHERE source = 'markup_responses' AND reason = 'ok'
) WHERE rn = 1
