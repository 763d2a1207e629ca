WITH $page_rows,
lists AS (
    SELECT page_id, coalesce(string_agg(ticker, ',' ORDER BY pos), '') AS symbols
    FROM headers LEFT JOIN page_rows USING (page_id)
    GROUP BY page_id
    HAVING count(pos) = count(ticker)
)
SELECT page_id, url, symbols FROM constituent_pages LEFT JOIN lists USING (page_id)
