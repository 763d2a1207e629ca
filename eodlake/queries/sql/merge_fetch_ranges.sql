WITH $request_symbols, $runs,
wanted AS (
    SELECT *, max(end_date) OVER (
        PARTITION BY ticker, bar_interval ORDER BY start_date, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM runs JOIN symbols USING (request_id)
    WHERE start_date < end_date
),
united AS (
    SELECT *, count(*) FILTER (start_date > reach) OVER (PARTITION BY ticker, bar_interval
        ORDER BY start_date) AS range_no
    FROM wanted
)
SELECT ticker, bar_interval, min(start_date) AS start_date, max(end_date) AS end_date, count(*) AS requests
FROM united
GROUP BY ticker, bar_interval, range_no
