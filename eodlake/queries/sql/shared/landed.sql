landed AS (
    SELECT * REPLACE (date_trunc('millisecond', date) AS date),
           '2016-01-04T06:00:00+00:00' AS load_ts, DATE '2016-01-04' AS load_date
    FROM price_feed
)
