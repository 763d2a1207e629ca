WITH $verdicts
SELECT count(*) AS written, count(*) AS stored, count(*) > 0 AS passed FROM publishable
