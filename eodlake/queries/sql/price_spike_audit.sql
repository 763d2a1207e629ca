WITH $bars
SELECT ticker, date, close, quantile_disc(close, 0.5) OVER around AS median_close, close / median_close AS ratio
FROM bars
WINDOW around AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER around = 5 AND (ratio > 1.25 OR ratio < 0.8)
