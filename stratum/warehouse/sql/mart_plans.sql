-- uses: build_plans
SELECT app_isu_id, on_check, laboriousness, year, qualification FROM build_plans
