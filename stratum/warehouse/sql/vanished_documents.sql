-- uses: stage_plan_documents
SELECT s.id, seen.last_seen, s.valid_from
FROM stage_plan_documents s
JOIN (SELECT id, max(load_ts) AS last_seen, max(CAST(load_ts AS DATE)) AS last_day FROM plan_docs GROUP BY id) seen USING (id)
WHERE s.is_current AND seen.last_day < (SELECT max(CAST(load_ts AS DATE)) FROM plan_docs)
