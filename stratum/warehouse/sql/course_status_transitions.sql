-- uses: stage_course_changes
SELECT CAST(update_ts AS DATE) AS day, from_status, to_status, count(*) AS courses FROM (
  SELECT update_ts, status AS to_status, lag(status) OVER w AS from_status, lag(update_ts) OVER w AS prev_ts
  FROM stage_course_changes WINDOW w AS (PARTITION BY id ORDER BY update_ts)
) WHERE prev_ts IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
