WITH $curated,
symbols AS (
    SELECT ticker, max(load_date) AS last_load_date, max(date) FILTER (NOT isnan(close)) AS last_bar_date
    FROM curated
    GROUP BY ticker
)
SELECT ticker, last_load_date,
       (SELECT count(DISTINCT load_date) FROM curated WHERE load_date > last_load_date) AS loads_missed,
       last_bar_date,
       CASE WHEN last_bar_date IS NOT NULL THEN (
           SELECT count(*) FROM trading_days WHERE date > last_bar_date AND date < (SELECT max(load_date) FROM curated)
       ) END AS days_behind
FROM symbols
