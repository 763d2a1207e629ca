WITH $page_rows
SELECT * FROM page_rows
