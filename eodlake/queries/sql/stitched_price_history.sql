WITH RECURSIVE $rename_chains, $bars
SELECT coalesce(reached, ticker) AS current_ticker, date, ticker AS source_ticker, close, volume
FROM bars LEFT JOIN chain_ends USING (ticker)
QUALIFY row_number() OVER (PARTITION BY current_ticker, date ORDER BY coalesce(hops, 0), ticker) = 1
