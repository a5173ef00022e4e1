WITH channel AS (
    SELECT pp.ID_PP, substr(rtrim(p.PointName, ' '), greatest(length(rtrim(p.PointName, ' ')) - 8, 1), 8) AS gtp
    FROM point_params pp JOIN points p USING (ID_Point)
    WHERE pp.ID_Param = 153 AND p.PointName LIKE 'Генерация%{GVIE%'
      AND NOT regexp_matches(p.PointName, 'GVIE(0001|0012|0416|0167|0007|0987|0988|0989|0991|0994|1372)')
), reading AS (
    SELECT DISTINCT c.ID_PP, c.gtp, date_trunc('hour', m.DT) AS h
    FROM point_mains m JOIN channel c USING (ID_PP)
    WHERE m.Val IS NOT NULL AND m.DT >= TIMESTAMP '2015-04-01' AND m.DT < TIMESTAMP '2024-06-15 10:00'
), empty AS (
    SELECT w.ID_PP, w.gtp, w.h
    FROM (SELECT ID_PP, gtp, unnest(generate_series(opens, TIMESTAMP '2024-06-15 09:00', INTERVAL 1 HOUR)) AS h
          FROM (SELECT ID_PP, gtp, min(h) AS opens FROM reading GROUP BY ID_PP, gtp)) w
    ANTI JOIN reading r ON r.ID_PP = w.ID_PP AND r.h = w.h
), marked AS (
    SELECT e.*, e.h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY e.ID_PP ORDER BY e.h) AS run,
           EXISTS (SELECT 1 FROM reading r WHERE r.gtp = e.gtp AND r.h = e.h) AS partial
    FROM empty e
)
SELECT ID_PP, gtp, min(h)::TIMESTAMP AS first_hour, max(h)::TIMESTAMP AS last_hour, count(*) AS hours,
       max(h) = TIMESTAMP '2024-06-15 09:00' AS ongoing, count(*) FILTER (partial) AS partial_hours
FROM marked GROUP BY ID_PP, gtp, run
