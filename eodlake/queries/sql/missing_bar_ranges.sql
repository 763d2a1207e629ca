WITH held AS (SELECT DISTINCT ticker, date, true AS present FROM gold_prices),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM held GROUP BY ticker),
expected AS (
    SELECT ticker, date, present, count(present) OVER (PARTITION BY ticker ORDER BY date) AS present_before
    FROM (spans JOIN trading_days ON date BETWEEN first_date AND last_date) LEFT JOIN held USING (ticker, date)
)
SELECT ticker, min(date) AS start_date, max(date) + 1 AS end_date, count(*) AS missing_days
FROM expected
WHERE present IS NULL
GROUP BY ticker, present_before
