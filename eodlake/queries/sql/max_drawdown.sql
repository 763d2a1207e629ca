WITH $bars,
falls AS (SELECT ticker, date, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak, 1 - close / peak AS fall
    FROM bars),
troughs AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) = 1)
SELECT ticker, fall AS max_drawdown,
       (SELECT min(date) FROM bars b WHERE b.ticker = t.ticker AND fall > 0 AND close = peak) AS peak_date,
       CASE WHEN fall > 0 THEN date END AS trough_date,
       (SELECT min(date) FROM bars b WHERE b.ticker = t.ticker AND fall > 0 AND close >= peak AND b.date > t.date)
           AS recovery_date
FROM troughs t
