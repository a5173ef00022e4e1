-- Per site: forecast hours, distinct versions, most versions of one hour and
-- hours whose latest version changed the radiation value against the one before.
WITH v AS (
  SELECT DISTINCT ON (gtp, datetime_msc, loadtime, ingest_seq)
         gtp, datetime_msc, loadtime, ingest_seq, HRES_SSRD_FRCST_GEOOBJ AS x
  FROM weather
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gtp, datetime_msc ORDER BY loadtime DESC, ingest_seq DESC) AS r,
         count(*) OVER (PARTITION BY gtp, datetime_msc) AS n
  FROM v
), per_hour AS (
  SELECT gtp, datetime_msc, max(n) AS n,
         bool_or(r = 2) AS has_prev,
         max(x) FILTER (WHERE r = 1) AS last_x, max(x) FILTER (WHERE r = 2) AS prev_x
  FROM ranked WHERE r <= 2 GROUP BY gtp, datetime_msc
)
SELECT gtp, count(*) AS hours, CAST(sum(n) AS BIGINT) AS versions, CAST(max(n) AS BIGINT) AS max_versions,
       count(*) FILTER (WHERE has_prev AND last_x IS DISTINCT FROM prev_x) AS revised_hours
FROM per_hour GROUP BY gtp
