-- uses: _current_editor_elements
WITH cands AS (
  SELECT DISTINCT editor_id AS id, username, first_name, last_name, email, isu_number FROM _current_editor_elements
), ok AS (
  SELECT * FROM cands
  WHERE coalesce(length(username) <= 50, true) AND coalesce(length(first_name) <= 50, true)
    AND coalesce(length(last_name) <= 50, true) AND coalesce(length(email) <= 50, true)
    AND coalesce(length(isu_number) <= 6, true)
)
SELECT id, username, first_name, last_name, email, isu_number FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY username NULLS LAST, first_name NULLS LAST,
           last_name NULLS LAST, email NULLS LAST, isu_number NULLS LAST) AS rn
  FROM ok WHERE id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM ok WHERE id IS NULL
