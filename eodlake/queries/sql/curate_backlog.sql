WITH $curated,
caught_up AS (
    SELECT *, false AS added FROM silver_bars
    UNION ALL
    SELECT *, true FROM curated WHERE load_date NOT IN (SELECT load_date FROM silver_bars)
)
SELECT load_date, added AS curated, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date
FROM caught_up
GROUP BY ALL
