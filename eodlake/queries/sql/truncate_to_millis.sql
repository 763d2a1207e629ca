WITH $landed
SELECT * EXCLUDE (load_ts, load_date) FROM landed
