SELECT * FROM silver_bars WHERE load_date = (SELECT max(load_date) FROM silver_bars)
