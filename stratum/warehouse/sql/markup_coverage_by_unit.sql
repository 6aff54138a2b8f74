-- uses: _current_unit_objects, build_markup
WITH pairs AS (SELECT DISTINCT fak_id, wp_id FROM _current_unit_objects),
m AS (SELECT id, bool_or(coalesce(prerequisites_cnt > 0 AND outcomes_cnt > 0, false)) AS complete FROM build_markup GROUP BY id)
SELECT fak_id, count(*) AS courses,
       count(*) FILTER (WHERE m.complete) AS complete,
       count(*) FILTER (WHERE NOT m.complete) AS incomplete,
       count(*) FILTER (WHERE m.id IS NULL) AS missing,
       (count(*) FILTER (WHERE m.complete))::DOUBLE / count(*) AS complete_share
FROM pairs p LEFT JOIN m ON m.id = p.wp_id GROUP BY fak_id
