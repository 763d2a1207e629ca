WITH seen AS (
    SELECT ticker, date, load_ts, close, volume
    FROM gold_prices
    WHERE load_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date, load_ts ORDER BY close DESC, volume DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY load_ts)
              - row_number() OVER (PARTITION BY ticker, date, close, volume ORDER BY load_ts) AS run
    FROM seen
)
SELECT ticker, date, (row_number() OVER in_turn)::INT AS version_no, close, volume, min(load_ts) AS valid_from,
       lead(min(load_ts)) OVER in_turn AS valid_to, count(*) AS sightings
FROM runs
GROUP BY ticker, date, close, volume, run
WINDOW in_turn AS (PARTITION BY ticker, date ORDER BY min(load_ts))
