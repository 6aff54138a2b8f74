-- uses: stage_markup
SELECT id, title, discipline_code, prerequisites, outcomes,
       CAST(CASE WHEN json_type(prerequisites) = 'ARRAY' AND json_array_length(prerequisites) <= 32767
                 THEN json_array_length(prerequisites) END AS SMALLINT) AS prerequisites_cnt,
       CAST(CASE WHEN json_type(outcomes) = 'ARRAY' AND json_array_length(outcomes) <= 32767
                 THEN json_array_length(outcomes) END AS SMALLINT) AS outcomes_cnt
FROM stage_markup
