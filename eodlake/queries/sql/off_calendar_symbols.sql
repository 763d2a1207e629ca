SELECT ticker, count(*) AS days, count(*) FILTER (date NOT IN (FROM trading_days)) AS closed_days,
       bool_and(date IN (FROM trading_days) OR date + 1 IN (FROM trading_days)) AS dated_early
FROM (SELECT DISTINCT ticker, date FROM gold_prices)
WHERE date >= (SELECT min(date) FROM trading_days) AND date < (SELECT max(date) FROM trading_days)
GROUP BY ticker
HAVING bool_or(date NOT IN (FROM trading_days))
