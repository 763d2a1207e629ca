WITH $records
SELECT ticker, date, open, high, low, close, volume, load_ts
FROM records JOIN payload_statuses USING (payload_id)
WHERE status = 'loaded'
