WITH $page_rows,
copies AS (SELECT url, fetched_at, max(page_id) AS page_id FROM readable_pages GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at) AS page_no FROM copies),
mentions AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY url, ticker ORDER BY page_no) AS spell
    FROM numbered JOIN members USING (page_id)
),
spells AS (
    SELECT url, ticker, min(fetched_at) AS valid_from, max(page_no) + 1 AS page_no, count(*) AS page_count
    FROM mentions
    GROUP BY url, ticker, spell
)
SELECT url, ticker, valid_from, fetched_at AS valid_to, page_count FROM spells LEFT JOIN numbered USING (url, page_no)
