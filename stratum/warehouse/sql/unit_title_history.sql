-- Every (unit, title) of the received unit-course rows with its first and
-- last load time and number of load days.
SELECT fak_id, fak_title, min(load_ts) AS first_seen, max(load_ts) AS last_seen,
       CAST(count(DISTINCT CAST(load_ts AS DATE)) AS BIGINT) AS loads
FROM unit_courses
GROUP BY fak_id, fak_title
