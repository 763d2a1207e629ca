SELECT ticker AS "TICKER", date AS "DATE", if(isnan(open), NULL, open) AS "OPEN", if(isnan(high), NULL, high) AS "HIGH",
       if(isnan(low), NULL, low) AS "LOW", if(isnan(close), NULL, close) AS "CLOSE", coalesce(volume, 0) AS "VOLUME",
       load_ts AS "LOAD_TS"
FROM silver_bars
