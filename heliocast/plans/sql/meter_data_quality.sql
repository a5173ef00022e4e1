-- Per generation channel: readings, repeated rows beyond their first copy,
-- reading times with several values, nulls, negatives, placeholder stamps
-- (before 1901), readings off the :00/:30 grid, first and last real time.
WITH channels AS (
SELECT pp.ID_PP, pp.ID_Point, p.PointName,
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
), r AS (
  SELECT m.ID_PP, c.gtp, m.DT, m.Val FROM point_mains m JOIN channels c ON m.ID_PP = c.ID_PP
), per_row AS (
  SELECT ID_PP, gtp, DT, Val, count(*) AS n FROM r GROUP BY ID_PP, gtp, DT, Val
), per_time AS (
  SELECT ID_PP, gtp, DT, sum(n) AS rows_, sum(n - 1) AS repeated, count(DISTINCT Val) AS vals,
         sum(CASE WHEN Val IS NULL THEN n ELSE 0 END) AS nulls,
         sum(CASE WHEN Val < 0 THEN n ELSE 0 END) AS negative
  FROM per_row GROUP BY ID_PP, gtp, DT
)
SELECT ID_PP, gtp,
       CAST(sum(rows_) AS BIGINT) AS readings,
       CAST(sum(repeated) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE vals > 1) AS BIGINT) AS revised_times,
       CAST(sum(nulls) AS BIGINT) AS null_values,
       CAST(sum(negative) AS BIGINT) AS negative_values,
       CAST(sum(CASE WHEN DT < TIMESTAMP '1901-01-01' THEN rows_ ELSE 0 END) AS BIGINT) AS placeholder_stamps,
       CAST(sum(CASE WHEN DT >= TIMESTAMP '1901-01-01'
                      AND (minute(DT) NOT IN (0, 30) OR second(DT) <> 0) THEN rows_ ELSE 0 END) AS BIGINT) AS off_grid,
       min(DT) FILTER (WHERE DT >= TIMESTAMP '1901-01-01') AS first_dt,
       max(DT) FILTER (WHERE DT >= TIMESTAMP '1901-01-01') AS last_dt
FROM per_time GROUP BY ID_PP, gtp
