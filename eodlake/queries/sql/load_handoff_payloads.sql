WITH $records
SELECT s.*, count(pos) AS rows_loaded, min(date) AS first_date, max(date) AS last_date
FROM payload_statuses s LEFT JOIN records r ON r.payload_id = s.payload_id AND status = 'loaded'
GROUP BY ALL
