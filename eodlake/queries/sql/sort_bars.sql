SELECT * FROM silver_bars ORDER BY load_date, ticker NULLS FIRST, date NULLS FIRST
