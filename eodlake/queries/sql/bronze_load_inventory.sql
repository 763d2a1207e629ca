WITH $curated
SELECT ticker, load_date, count(*) AS row_count, count(DISTINCT date) AS day_count, min(date) AS first_date,
       max(date) AS last_date, max(load_ts) AS load_ts, load_date = max(load_date) OVER () AS is_latest
FROM curated
GROUP BY ticker, load_date
