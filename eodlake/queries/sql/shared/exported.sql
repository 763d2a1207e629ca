exported AS (
    SELECT load_date, epoch_ms(date) AS date_millis, ticker, if(isfinite(open), open, NULL) AS open,
           if(isfinite(high), high, NULL) AS high, if(isfinite(low), low, NULL) AS low,
           if(isfinite(close), close, NULL) AS close, volume, load_ts
    FROM publishable
)
