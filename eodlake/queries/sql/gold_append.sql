WITH $verdicts
SELECT * EXCLUDE (load_date) FROM publishable
