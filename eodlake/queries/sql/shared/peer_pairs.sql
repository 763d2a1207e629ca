listed_returns AS (
    SELECT ticker, industry, date, simple_return FROM returns JOIN listings USING (ticker)
),
peer_pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS shared_days, corr(a.simple_return, b.simple_return) AS correlation
    FROM listed_returns a JOIN listed_returns b USING (industry, date)
    WHERE a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 60 AND min(a.simple_return) < max(a.simple_return)
        AND min(b.simple_return) < max(b.simple_return)
)
