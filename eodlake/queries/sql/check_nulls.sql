WITH $verdicts
SELECT load_date, null_tickers, null_dates, null_closes FROM verdicts
