SELECT * REPLACE (coalesce(volume, 0) AS volume) FROM silver_bars
