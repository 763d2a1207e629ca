WITH $default_range,
loaded AS (SELECT * REPLACE (date::DATE AS date) FROM default_range WHERE ticker IN (SELECT ticker FROM listings))
SELECT ticker, date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, close,
       coalesce(volume, 0) AS volume, '2016-01-04T06:00:00+00:00' AS load_ts
FROM loaded
WHERE (SELECT count(*) = count(DISTINCT (ticker, date)) AND count(*) = count(if(isnan(close), NULL, close)) FROM loaded)
