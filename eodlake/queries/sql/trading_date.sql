SELECT load_date, ticker, b.date AS instant, b.date::DATE AS date FROM bronze_bars b
