WITH lacking AS (
    SELECT unnest(['date', 'ticker', 'open', 'high', 'low', 'close', 'volume', 'load_ts']) AS name
    EXCEPT
    SELECT column_name FROM (DESCRIBE silver_bars)
)
SELECT DISTINCT load_date, (SELECT coalesce(string_agg(name), '') FROM lacking) AS missing,
       NOT EXISTS (FROM lacking) AS passed
FROM silver_bars
