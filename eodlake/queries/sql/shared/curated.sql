curated AS (
    SELECT date::DATE AS date, ticker, open, high, low, close, volume, load_ts, load_date FROM bronze_bars
)
