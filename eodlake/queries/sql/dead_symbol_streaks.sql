WITH $manifests,
mentions AS (SELECT load_ts[:10] AS day, unnest(requested) AS ticker, uploaded FROM manifests),
outcomes AS (
    SELECT ticker, day, list_contains(uploaded, ticker) AS delivered,
           max(CASE WHEN delivered THEN day END) OVER (PARTITION BY ticker) AS last_delivered
    FROM mentions
)
SELECT ticker, count(DISTINCT day) AS days_requested, count(DISTINCT day) FILTER (delivered) AS days_delivered,
       last_delivered, count(DISTINCT day) FILTER (last_delivered IS NULL OR day > last_delivered) AS miss_streak
FROM outcomes
GROUP BY ticker, last_delivered
