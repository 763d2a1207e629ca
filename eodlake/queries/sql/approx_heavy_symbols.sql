SELECT ticker, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM gold_prices
GROUP BY ticker
QUALIFY 1000 * estimated_rows >= total_rows
