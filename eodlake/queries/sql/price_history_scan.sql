WITH $default_range
SELECT * FROM default_range WHERE ticker IN (SELECT ticker FROM listings)
