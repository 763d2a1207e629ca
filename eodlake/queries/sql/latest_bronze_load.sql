SELECT load_date, count(*) AS row_count FROM bronze_bars GROUP BY load_date QUALIFY load_date = max(load_date) OVER ()
