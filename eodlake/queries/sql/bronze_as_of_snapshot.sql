WITH $curated
SELECT *
FROM curated
WHERE load_date <= '2015-12-18' AND date IS NOT NULL AND NOT isnan(close)
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY load_date DESC, load_ts DESC, close DESC, volume DESC, open DESC, high DESC,
    low DESC
) = 1
