WITH $landed
SELECT * EXCLUDE (bar_interval)
FROM landed
WHERE bar_interval = '1d' AND date IS NOT NULL AND ticker IN (SELECT ticker FROM listings)
