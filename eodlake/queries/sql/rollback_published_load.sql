WITH load_days AS (
    SELECT DISTINCT load_ts[:10] AS day FROM gold_prices WHERE strftime(try_cast(day AS DATE), '%Y-%m-%d') = day
)
SELECT * FROM gold_prices WHERE (load_ts[:10] = (SELECT max(day) FROM load_days)) IS NOT TRUE
