-- Generation channels of covered solar sites with their site code.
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
