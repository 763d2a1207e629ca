WITH finite AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low
    )
    FROM gold_prices
    WHERE isfinite(close) AND close > 0
),
days AS (
    SELECT * FROM finite
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY load_ts DESC, close DESC, volume DESC, open DESC, high DESC, low DESC
    ) = 1
),
periods AS (
    SELECT *, '1wk' AS bar_interval, date_trunc('week', date)::DATE AS period_start FROM days
    UNION ALL
    SELECT *, '1mo', date_trunc('month', date)::DATE FROM days
)
SELECT ticker, bar_interval, period_start, first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high,
       min(low) AS low, last(close ORDER BY date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM periods
GROUP BY ticker, bar_interval, period_start
