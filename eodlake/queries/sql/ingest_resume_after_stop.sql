WITH $landed,
latest AS (SELECT max(load_date) AS latest FROM bronze_bars),
done AS (SELECT * FROM bronze_bars WHERE load_date = (FROM latest))
SELECT * FROM done
UNION ALL
SELECT * EXCLUDE (bar_interval) REPLACE ((FROM latest) || 'T23:59:59+00:00' AS load_ts, (FROM latest) AS load_date)
FROM landed
WHERE bar_interval = '1d' AND date::DATE >= '2010-10-08' AND date::DATE < (FROM latest)
  AND ticker IN (SELECT ticker FROM listings EXCEPT SELECT ticker FROM done)
