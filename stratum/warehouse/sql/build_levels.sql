-- uses: stage_plan_descriptions
WITH per AS (
  SELECT level_name, min(training_period) AS training_period FROM (
    SELECT DISTINCT training_period,
           CASE training_period WHEN '2' THEN 'магистратура' WHEN '4' THEN 'бакалавриат' ELSE 'специалитет' END AS level_name
    FROM stage_plan_descriptions
  ) GROUP BY level_name
)
SELECT CAST(row_number() OVER (ORDER BY level_name) AS INTEGER) AS id, training_period, level_name FROM per
