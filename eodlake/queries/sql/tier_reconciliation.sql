WITH bronze AS (SELECT load_date::VARCHAR AS load_day, ticker, date::DATE AS date FROM bronze_bars),
silver AS (SELECT load_date::VARCHAR AS load_day, ticker, date FROM silver_bars),
gold AS (SELECT coalesce(load_ts[:10], 'unknown') AS load_day, ticker, date FROM gold_prices),
facts AS (
    SELECT load_day, 'bronze' AS fact FROM bronze
    UNION ALL SELECT load_day, 'silver' FROM silver
    UNION ALL SELECT load_day, 'gold' FROM gold
    UNION ALL SELECT load_day, 'gold bar' FROM (SELECT DISTINCT * FROM gold)
    UNION ALL SELECT load_day, 'not curated' FROM (FROM bronze EXCEPT FROM silver) WHERE date IS NOT NULL
    UNION ALL SELECT load_day, 'not published' FROM (FROM silver EXCEPT FROM gold) WHERE ticker || date IS NOT NULL
)
SELECT load_day, count(*) FILTER (fact = 'bronze') AS bronze_rows, count(*) FILTER (fact = 'silver') AS silver_rows,
       count(*) FILTER (fact = 'gold') AS gold_rows, count(*) FILTER (fact = 'not curated') AS not_curated,
       count(*) FILTER (fact = 'not published') AS not_published,
       gold_rows - count(*) FILTER (fact = 'gold bar') AS gold_surplus
FROM facts
GROUP BY load_day
