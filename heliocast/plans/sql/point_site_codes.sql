-- Site code cut from each meter point name: the at most 8 characters before
-- the last one, after trailing spaces are removed.
SELECT ID_Point,
       CASE WHEN length(rtrim(PointName, ' ')) <= 1 THEN ''
            ELSE substring(rtrim(PointName, ' '),
                           greatest(length(rtrim(PointName, ' ')) - 8, 1),
                           least(8, length(rtrim(PointName, ' ')) - 1)) END AS gtp
FROM points
