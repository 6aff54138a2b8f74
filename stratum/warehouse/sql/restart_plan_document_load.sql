-- uses: stage_plan_documents
SELECT * FROM stage_plan_documents
