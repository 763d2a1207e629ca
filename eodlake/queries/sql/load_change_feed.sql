WITH $curated,
priced AS (
    SELECT ticker, load_date, date, close, volume
    FROM curated
    WHERE date IS NOT NULL AND NOT isnan(close)
    QUALIFY row_number() OVER (PARTITION BY ticker, load_date, date ORDER BY close DESC, volume DESC) = 1
),
loads AS (
    SELECT ticker, load_date, min(date) AS first_day, max(date) AS last_day,
           row_number() OVER (PARTITION BY ticker ORDER BY load_date) AS load_no
    FROM priced
    GROUP BY ticker, load_date
),
newer AS (
    SELECT ticker, load_no, date, close AS new_close, volume AS new_volume
    FROM priced JOIN loads USING (ticker, load_date)
),
older AS (SELECT ticker, load_no + 1 AS load_no, date, new_close AS old_close, new_volume AS old_volume FROM newer)
SELECT ticker, load_date, date, CASE
    WHEN old_close IS NULL THEN 'insert'
    WHEN new_close IS NULL THEN 'delete'
    WHEN old_close <> new_close OR old_volume IS DISTINCT FROM new_volume THEN 'update'
END AS change_type, old_close, old_volume, new_close, new_volume
FROM (older FULL JOIN newer USING (ticker, load_no, date)) JOIN loads USING (ticker, load_no)
WHERE change_type IS NOT NULL AND date BETWEEN first_day AND last_day
