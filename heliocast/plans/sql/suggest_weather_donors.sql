-- Per metered site, the donor station whose forecast radiation correlates best
-- with its hourly generation over the 80-day lookback of the 2024-06-15 run.
WITH channels AS (
SELECT pp.ID_PP,
       CASE WHEN length(rtrim(p.PointName, ' ')) <= 1 THEN ''
            ELSE substring(rtrim(p.PointName, ' '),
                           greatest(length(rtrim(p.PointName, ' ')) - 8, 1),
                           least(8, length(rtrim(p.PointName, ' ')) - 1)) END AS gtp
FROM point_params pp JOIN points p ON pp.ID_Point = p.ID_Point
WHERE pp.ID_Param = 153
  AND p.PointName LIKE 'Генерация%{GVIE%'
  AND NOT (contains(p.PointName, 'GVIE0001') OR contains(p.PointName, 'GVIE0012')
        OR contains(p.PointName, 'GVIE0416') OR contains(p.PointName, 'GVIE0167')
        OR contains(p.PointName, 'GVIE0007') OR contains(p.PointName, 'GVIE0987')
        OR contains(p.PointName, 'GVIE0988') OR contains(p.PointName, 'GVIE0989')
        OR contains(p.PointName, 'GVIE0991') OR contains(p.PointName, 'GVIE0994')
        OR contains(p.PointName, 'GVIE1372'))
), actuals AS (
  SELECT c.gtp, min(m.DT) AS dt, round_even(sum(m.Val), -2) + 0.0 AS fact
  FROM point_mains m JOIN channels c ON m.ID_PP = c.ID_PP
  WHERE m.DT >= TIMESTAMP '2024-03-27 00:00:00'
  GROUP BY c.gtp, date_trunc('hour', m.DT)
), radiation AS (
  SELECT gtp, datetime_msc AS dt, HRES_SSRD_FRCST_GEOOBJ AS ssrd FROM weather
  QUALIFY row_number() OVER (PARTITION BY gtp, datetime_msc ORDER BY loadtime DESC, ingest_seq DESC) = 1
), paired AS (
  SELECT a.gtp, r.gtp AS donor_gtp, a.fact, r.ssrd
  FROM actuals a JOIN radiation r USING (dt) WHERE isfinite(a.fact) AND isfinite(r.ssrd)
), correlated AS (
  SELECT gtp, donor_gtp, count(*) AS hours, corr(fact, ssrd) AS correlation
  FROM paired GROUP BY ALL
  HAVING count(*) >= 168 AND min(fact) < max(fact) AND min(ssrd) < max(ssrd)
), best AS (
  SELECT *, max(correlation) OVER (PARTITION BY gtp) AS highest FROM correlated
  WHERE donor_gtp IN (SELECT gtp FROM stations) AND donor_gtp NOT IN (SELECT target_gtp FROM site_aliases)
), chosen AS (
  SELECT gtp, donor_gtp, hours, correlation FROM best WHERE correlation >= highest - 1e-9
  QUALIFY row_number() OVER (PARTITION BY gtp ORDER BY donor_gtp) = 1
)
SELECT s.gtp, b.donor_gtp, b.hours, b.correlation, o.correlation AS current_correlation
FROM (SELECT DISTINCT gtp FROM actuals) s
LEFT JOIN chosen b ON b.gtp = s.gtp
LEFT JOIN correlated o ON o.gtp = s.gtp AND o.donor_gtp = s.gtp
