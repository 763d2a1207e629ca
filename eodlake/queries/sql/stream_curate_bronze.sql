WITH $curated
SELECT * FROM curated
