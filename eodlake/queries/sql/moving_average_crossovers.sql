WITH $bars,
means AS (
    SELECT ticker, date, close,
           CASE WHEN bar_no >= 50 THEN avg(close) OVER (PARTITION BY ticker
               ORDER BY date ROWS 49 PRECEDING) END AS sma_50,
           CASE WHEN bar_no >= 200 THEN avg(close) OVER (PARTITION BY ticker
               ORDER BY date ROWS 199 PRECEDING) END AS sma_200,
           sma_50 > sma_200 * (1 + 1e-9) AS above
    FROM bars
)
SELECT * EXCLUDE (above), CASE
    WHEN above AND NOT lag(above) OVER by_date THEN 'up'
    WHEN NOT above AND lag(above) OVER by_date THEN 'down'
END AS crossover
FROM means
WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
