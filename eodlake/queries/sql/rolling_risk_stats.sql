WITH $bars
SELECT ticker, date, close,
       CASE WHEN bar_no > 20 THEN stddev_samp(simple_return) OVER recent * sqrt(252) END AS volatility,
       max(close) OVER past_year AS high_52w, min(close) OVER past_year AS low_52w
FROM bars
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
       past_year AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING)
