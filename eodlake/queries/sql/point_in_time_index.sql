WITH $page_rows, $bars,
in_force AS (
    SELECT url, date, last(page_id ORDER BY fetched_at, page_id) AS page_id
    FROM readable_pages JOIN (SELECT DISTINCT date FROM returns) ON fetched_at::DATE < date
    GROUP BY url, date
)
SELECT url, date, count(*) AS priced_members, avg(simple_return) AS index_return,
       100 * product(1 + index_return) OVER (PARTITION BY url ORDER BY date) AS index_level
FROM in_force JOIN members USING (page_id) JOIN returns USING (ticker, date)
GROUP BY url, date
