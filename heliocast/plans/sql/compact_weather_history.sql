WITH kept AS (
    SELECT DISTINCT gtp, datetime_msc, loadtime FROM weather
), flagged AS (
    SELECT CAST(loadtime AS DATE) AS load_date,
           loadtime = max(loadtime) OVER (PARTITION BY gtp, datetime_msc) AS is_current
    FROM kept
), stored AS (
    SELECT CAST(loadtime AS DATE) AS load_date, count(*) AS rows_before FROM weather GROUP BY ALL
)
SELECT load_date, rows_before, count(*) AS rows_after, count(*) FILTER (is_current) AS current_rows
FROM stored JOIN flagged USING (load_date) GROUP BY ALL
