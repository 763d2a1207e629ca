WITH RECURSIVE $rename_chains
SELECT ticker, reached AS current_ticker, hops, CASE
    WHEN hops IS NULL THEN 'loop'
    WHEN hops = 0 THEN 'current'
    WHEN reached IN (SELECT ticker FROM listings) THEN 'renamed'
    ELSE 'unlisted'
END AS status
FROM listings LEFT JOIN chain_ends USING (ticker)
