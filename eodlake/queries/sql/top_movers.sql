WITH $bars
SELECT date, if(simple_return > 0, 'gain', 'loss') AS side,
       (row_number() OVER (PARTITION BY date, simple_return > 0
           ORDER BY abs(simple_return) DESC, ticker))::INT AS place,
       ticker, close, simple_return
FROM returns
WHERE simple_return <> 0
QUALIFY place <= 10
