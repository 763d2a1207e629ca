WITH $bars,
paired AS (SELECT ticker, simple_return AS own, avg(simple_return) OVER (PARTITION BY date) AS market FROM returns)
SELECT ticker, count(*) AS return_count,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM paired
GROUP BY ticker
HAVING count(*) >= 60
