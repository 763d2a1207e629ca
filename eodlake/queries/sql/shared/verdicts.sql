verdicts AS (
    SELECT load_date, count(*) AS row_count,
           count(*) FILTER (ticker IS NULL) AS null_tickers,
           count(*) FILTER (date IS NULL) AS null_dates,
           count(*) FILTER (close IS NULL OR isnan(close)) AS null_closes,
           count(*) - count(DISTINCT (ticker, date)) AS duplicate_rows,
           null_tickers + null_dates + null_closes + duplicate_rows = 0 AS passed
    FROM silver_bars
    GROUP BY load_date
),
publishable AS (
    SELECT ticker, date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low,
           close, coalesce(volume, 0) AS volume, load_ts, load_date
    FROM silver_bars
    WHERE load_date IN (SELECT load_date FROM verdicts WHERE passed)
)
