WITH $bars,
served AS (
    SELECT ticker, f.date::DATE AS date, close AS served_close
    FROM price_feed f
    WHERE bar_interval = '1d' AND isfinite(close) AND close > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, f.date::DATE ORDER BY f.date, close DESC) = 1
),
matches AS (
    SELECT ticker, date, close / served_close AS ratio, ratio < 0.999 OR ratio > 1.001 AS off
    FROM bars JOIN served USING (ticker, date)
)
SELECT ticker, count(*) AS compared, count(*) FILTER (off) AS drifted, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
       min(date) FILTER (off) AS first_drift, max(date) FILTER (off) AS last_drift
FROM matches
GROUP BY ticker
