WITH $bars,
months AS (SELECT ticker, date_trunc('month', date)::DATE AS month_start, arg_max(close, date) AS close
    FROM bars GROUP BY ALL),
ranked AS (
    SELECT m.month_start, m.close / past.close - 1 AS momentum, ahead.close / m.close - 1 AS following_return,
           row_number() OVER (PARTITION BY m.month_start ORDER BY m.close / past.close - 1, m.ticker) - 1 AS place,
           count(*) OVER (PARTITION BY m.month_start) AS ranked_symbols
    FROM months m
    JOIN months past ON past.ticker = m.ticker AND past.month_start = m.month_start - INTERVAL 6 MONTHS
    LEFT JOIN months ahead ON ahead.ticker = m.ticker AND ahead.month_start = m.month_start + INTERVAL 1 MONTH
)
SELECT month_start, (5 * place // ranked_symbols + 1)::INT AS quintile, count(*) AS symbols,
       avg(momentum) AS mean_momentum, avg(following_return) AS next_return
FROM ranked
GROUP BY ALL
