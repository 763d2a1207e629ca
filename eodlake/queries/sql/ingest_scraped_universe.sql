WITH $page_rows, $default_range,
newest AS (
    SELECT page_id FROM readable_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
universe AS (SELECT ticker, count(*) AS lists FROM members JOIN newest USING (page_id) GROUP BY ticker)
SELECT ticker, lists, count(date) AS bars, min(date::DATE) AS first_date, max(date::DATE) AS last_date
FROM universe LEFT JOIN default_range USING (ticker)
GROUP BY ticker, lists
