first_tables AS (
    SELECT page_id, regexp_extract_all(
        regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?</table>'),
        '(?is)<tr\b.*?</tr>'
    ) AS table_rows
    FROM constituent_pages
),
table_cells AS (
    SELECT page_id, place, [
        nullif(regexp_replace(
            replace(replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&#46;', '.'),
                '&amp;', '&'),
            '\A[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+\z', '', 'g'
        ), '')
        FOR cell IN regexp_extract_all(markup, '(?is)<t[dh]\b.*?</t[dh]>')
    ] AS cells
    FROM (SELECT page_id, unnest(table_rows) AS markup, generate_subscripts(table_rows, 1) AS place FROM first_tables)
),
headers AS (
    SELECT page_id, cells AS header FROM table_cells WHERE place = 1 AND list_contains(cells, 'Symbol')
),
page_rows AS (
    SELECT page_id, (place - 1)::INT AS pos, cells[list_position(header, 'Symbol')] AS symbol,
           replace(symbol, '.', '-') AS ticker, cells[list_position(header, 'Security')] AS company,
           cells[list_position(header, 'Sector')] AS sector
    FROM table_cells JOIN headers USING (page_id)
    WHERE place > 1
),
members AS (
    SELECT page_id, upper(replace(ticker, 'ß', 'ss')) AS ticker, min(pos) AS pos
    FROM page_rows
    WHERE ticker IS NOT NULL
    GROUP BY ALL
),
readable_pages AS (
    SELECT page_id, url, fetched_at FROM constituent_pages WHERE page_id IN (SELECT page_id FROM members)
)
