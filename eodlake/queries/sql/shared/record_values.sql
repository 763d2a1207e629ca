SELECT epoch_ms(date) AS date, ticker, CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high, CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close, coalesce(volume, 0) AS volume, load_ts
FROM silver_bars
