SELECT load_date, ticker, date, count(*) - 1 AS surplus_rows FROM silver_bars GROUP BY ALL HAVING count(*) > 1
