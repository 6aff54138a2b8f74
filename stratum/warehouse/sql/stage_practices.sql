WITH ok AS (
  SELECT *, CAST(load_ts AS DATE) AS load FROM practices
  WHERE coalesce(length(discipline_code) <= 20, true) AND coalesce(length(language) <= 20, true)
    AND coalesce(length(practice_base) <= 20, true) AND coalesce(length(ze_v_sem) <= 30, true)
    AND coalesce(length(structural_unit) <= 30, true)
), snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, load ORDER BY load_ts DESC, page DESC, title DESC NULLS LAST,
             description DESC NULLS LAST, discipline_code DESC NULLS LAST, year DESC NULLS LAST, authors DESC NULLS LAST,
             op_leader DESC NULLS LAST, language DESC NULLS LAST, qualification DESC NULLS LAST,
             kind_of_practice DESC NULLS LAST, type_of_practice DESC NULLS LAST, format_practice DESC NULLS LAST,
             ze_v_sem DESC NULLS LAST, number_of_semesters DESC NULLS LAST, practice_base DESC NULLS LAST,
             structural_unit DESC NULLS LAST, bibliographic_reference DESC NULLS LAST, prerequisites DESC NULLS LAST,
             outcomes DESC NULLS LAST) AS rn
    FROM ok
  ) WHERE rn = 1
), opened AS (
  SELECT * FROM (
    SELECT *, lag(load) OVER w AS pl, lag(title) OVER w AS pt, lag(description) OVER w AS pd
    FROM snap WINDOW w AS (PARTITION BY id ORDER BY load)
  ) WHERE pl IS NULL OR title IS DISTINCT FROM pt OR description IS DISTINCT FROM pd
)
SELECT id, discipline_code, title, description, year, authors, op_leader, language, qualification,
       kind_of_practice, type_of_practice, format_practice, ze_v_sem, number_of_semesters, practice_base,
       structural_unit, bibliographic_reference, prerequisites, outcomes, load_ts AS valid_from,
       load = max(load) OVER (PARTITION BY id) AS is_current
FROM opened
