WITH $manifests,
held AS (SELECT load_ts, ticker, count(*) AS bars FROM bronze_bars GROUP BY ALL),
pairs AS (SELECT * FROM held FULL JOIN (SELECT *, true AS claimed FROM claims) USING (load_ts, ticker))
SELECT load_ts, ticker, coalesce(p.bars, 0) AS bars, CASE
    WHEN claimed AND p.bars > 0 THEN 'ok'
    WHEN p.bars > 0 THEN 'unlisted'
    WHEN EXISTS (
        SELECT 1 FROM held h WHERE h.ticker = p.ticker AND h.load_ts > p.load_ts AND h.load_ts[:10] = p.load_ts[:10]
    ) THEN 'replaced'
    ELSE 'lost'
END AS status
FROM pairs p
