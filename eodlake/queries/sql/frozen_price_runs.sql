WITH $bars,
runs AS (SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run FROM bars)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, close,
       count(*) FILTER (volume = 0) AS zero_volume_bars
FROM runs
GROUP BY ticker, close, run
HAVING count(*) >= 5
