latest_rows AS (
    SELECT ticker, date, close, volume, load_ts
    FROM gold_prices
    WHERE isfinite(close) AND close > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY load_ts DESC NULLS LAST, close DESC, volume DESC) = 1
),
bars AS (
    SELECT *, row_number() OVER by_date AS bar_no, lag(date) OVER by_date AS previous_date,
           lag(close) OVER by_date AS previous_close, close / previous_close - 1 AS simple_return
    FROM latest_rows
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
),
returns AS (
    SELECT * FROM bars WHERE bar_no > 1
)
