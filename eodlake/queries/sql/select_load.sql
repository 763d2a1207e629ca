SELECT * FROM bronze_bars WHERE load_date = (SELECT max(load_date) FROM bronze_bars)
