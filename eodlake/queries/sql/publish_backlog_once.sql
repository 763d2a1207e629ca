WITH $verdicts,
offered AS (
    SELECT load_date, row_number() OVER (PARTITION BY ticker, date, load_ts ORDER BY load_date) > 1 OR EXISTS (
        SELECT 1 FROM gold_prices g WHERE g.ticker = p.ticker AND g.date = p.date
            AND g.load_ts IS NOT DISTINCT FROM p.load_ts
    ) AS held
    FROM publishable p
)
SELECT load_date, passed, row_count, count(*) FILTER (NOT held) AS appended, count(*) FILTER (held) AS already_there
FROM verdicts LEFT JOIN offered USING (load_date)
GROUP BY ALL
