WITH $bars,
valued AS (
    SELECT date_trunc('month', date)::DATE AS month_start, ticker, close * greatest(volume, 0) AS value,
           unnest(['industry', 'sector', 'market']) AS grain,
           unnest([coalesce(l.sector, 'unknown'), coalesce(l.sector, 'unknown'), 'all']) AS sector,
           unnest([coalesce(l.industry, 'unknown'), 'all', 'all']) AS industry
    FROM bars LEFT JOIN listings l USING (ticker)
)
SELECT month_start, grain, sector, industry, count(DISTINCT ticker) AS symbols, count(*) AS bars,
       sum(value) AS turnover,
       turnover / nullif(sum(turnover) OVER (PARTITION BY month_start, grain), 0) AS market_share
FROM valued
GROUP BY month_start, grain, sector, industry
