-- uses: stage_plan_documents
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, is_current
FROM stage_plan_documents
