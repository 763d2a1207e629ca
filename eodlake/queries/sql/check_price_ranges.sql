WITH judged AS (
    SELECT *, if(isnan(open), NULL, open) AS o, if(isnan(high), NULL, high) AS h, if(isnan(low), NULL, low) AS l,
           if(isnan(close), NULL, close) AS c
    FROM silver_bars
)
SELECT * EXCLUDE (o, h, l, c), unnest(list_distinct([
    CASE WHEN least(o, h, l, c) <= 0 OR isinf(greatest(o, h, l, c)) THEN 'bad_price' END,
    CASE WHEN h < l THEN 'high_below_low' END,
    CASE WHEN o < l OR o > h THEN 'open_outside' END,
    CASE WHEN c < l OR c > h THEN 'close_outside' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END
])) AS broken_rule
FROM judged
