WITH $curated
SELECT load_date, ticker, date, count(*) - 1 AS surplus_rows,
       count(DISTINCT (if(isnan(open), NULL, open), if(isnan(high), NULL, high), if(isnan(low), NULL, low),
           if(isnan(close), NULL, close), volume)) AS variants,
       min(if(isnan(close), NULL, close)) AS min_close, max(if(isnan(close), NULL, close)) AS max_close
FROM curated
WHERE date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
