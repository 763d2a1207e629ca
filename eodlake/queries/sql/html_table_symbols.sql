WITH $page_rows
SELECT page_id, pos, symbol FROM page_rows
