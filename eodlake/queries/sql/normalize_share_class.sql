WITH $page_rows
SELECT DISTINCT symbol, ticker FROM page_rows WHERE symbol IS NOT NULL
