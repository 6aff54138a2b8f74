-- uses: build_plans
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE NOT coalesce((qualification = 'bachelor' AND laboriousness = 240)
                                              OR (qualification = 'master' AND laboriousness = 120), false))::DOUBLE
                 / count(*) END AS ratio
FROM build_plans WHERE year = 2023
