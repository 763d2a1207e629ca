SELECT *, count(*) OVER (PARTITION BY ticker, date) AS versions
FROM gold_prices
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY load_ts DESC, close DESC, volume DESC, open DESC, high DESC, low DESC
) = 1
