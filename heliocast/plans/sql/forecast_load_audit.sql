-- Rows a forecast run writes and the distinct sites among them.
WITH capacity AS (
  SELECT gtp, def_power * 1000 AS def_power FROM sites
  WHERE contains(gtp, 'GVIE') OR contains(gtp, 'GKZ') OR contains(gtp, 'GROZ')
), nextday AS (
  SELECT * FROM weather
  WHERE loadtime >= TIMESTAMP '2024-03-27 00:00:00'
    AND datetime_msc BETWEEN TIMESTAMP '2024-06-16 00:00:00' AND TIMESTAMP '2024-06-17 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY gtp, datetime_msc
                             ORDER BY loadtime DESC, ingest_seq DESC) = 1
), score AS (
  SELECT w.gtp, w.datetime_msc, w.loadtime, w.* EXCLUDE (gtp, datetime_msc, loadtime, ingest_seq),
         CAST(month(w.datetime_msc) AS INTEGER) AS month,
         CAST(hour(w.datetime_msc) AS INTEGER) AS hour,
         c.def_power
  FROM nextday w LEFT JOIN capacity c ON c.gtp = w.gtp
)
SELECT count(*) AS row_count, count(DISTINCT gtp) AS site_count FROM score
