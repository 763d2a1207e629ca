WITH $verdicts,
offers AS (SELECT *, NULL::DATE AS load_date FROM gold_prices UNION ALL SELECT * FROM publishable)
SELECT * EXCLUDE (load_date), CASE
    WHEN load_date IS NULL THEN 'kept'
    WHEN bool_or(load_date IS NULL) OVER (PARTITION BY ticker, date) THEN 'updated'
    ELSE 'inserted'
END AS action
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY load_ts DESC, load_date NULLS FIRST, close DESC, volume DESC, open DESC, high DESC, low DESC
) = 1
