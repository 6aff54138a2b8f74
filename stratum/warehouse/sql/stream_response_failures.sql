-- uses: _responses
SELECT source, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS responses,
       count(*) FILTER (WHERE reason <> 'ok') AS failed,
       (count(*) FILTER (WHERE reason <> 'ok'))::DOUBLE / count(*) AS failed_share
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start FROM _responses
      WHERE source <> 'online_course_pages')
GROUP BY source, window_start
