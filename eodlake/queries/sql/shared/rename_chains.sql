walks(ticker, reached, hops) AS (
    SELECT ticker, ticker, 0 FROM listings
    UNION ALL
    SELECT w.ticker, renamed_to, hops + 1
    FROM walks w JOIN listings l ON l.ticker = reached
    WHERE renamed_to IS NOT NULL AND hops <= (SELECT count(renamed_to) FROM listings)
),
chain_ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT ticker FROM listings WHERE renamed_to IS NOT NULL)
)
