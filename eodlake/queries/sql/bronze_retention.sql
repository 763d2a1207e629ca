WITH $curated,
judged AS (
    SELECT *, load_date < max(load_date) OVER (PARTITION BY ticker) AS superseded, EXISTS (
        SELECT 1 FROM curated later
        WHERE later.ticker = c.ticker AND later.date = c.date AND later.load_date > c.load_date
            AND NOT isnan(later.close)
    ) AS covered
    FROM curated c
)
SELECT ticker, load_date, count(*) AS row_count, count(DISTINCT date) FILTER (NOT covered) AS uncovered_days,
       uncovered_days = 0 AND superseded AS expired
FROM judged
GROUP BY ticker, load_date, superseded
