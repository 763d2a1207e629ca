default_range AS (
    SELECT * FROM price_feed WHERE bar_interval = '1d' AND date::DATE >= '2010-10-08' AND date::DATE < '2015-10-09'
)
