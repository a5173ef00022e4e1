-- Current version of each site-hour: latest load time, then highest batch.
SELECT *
FROM weather
QUALIFY row_number() OVER (PARTITION BY gtp, datetime_msc
                           ORDER BY loadtime DESC, ingest_seq DESC) = 1
