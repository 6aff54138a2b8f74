-- uses: stage_plan_descriptions
WITH cands AS (
  SELECT DISTINCT CAST(TRY_CAST(direction_id AS BIGINT) AS INTEGER) AS direction_id, direction_code, direction_name
  FROM stage_plan_descriptions
  WHERE (direction_id IS NULL OR TRY_CAST(direction_id AS BIGINT) IS NOT NULL)
    AND coalesce(length(direction_code) <= 10, true) AND coalesce(length(direction_name) <= 100, true)
), rows AS (
  SELECT direction_id, direction_code, direction_name FROM (
    SELECT *, row_number() OVER (PARTITION BY direction_code ORDER BY direction_id NULLS LAST, direction_name NULLS LAST) AS rn
    FROM cands WHERE direction_code IS NOT NULL
  ) WHERE rn = 1
  UNION ALL SELECT * FROM cands WHERE direction_code IS NULL
)
SELECT CAST(row_number() OVER (ORDER BY direction_code NULLS LAST, direction_id NULLS LAST, direction_name NULLS LAST) AS INTEGER) AS id,
       direction_id, direction_code, direction_name
FROM rows
