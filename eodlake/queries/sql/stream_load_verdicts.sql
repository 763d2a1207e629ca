WITH $curated
SELECT load_date, count(*) AS row_count, count(*) - count(date) AS null_dates,
       count(*) - count(if(isnan(close), NULL, close)) AS null_closes,
       count(*) - count(DISTINCT (ticker, date)) AS duplicate_rows,
       null_dates + null_closes + duplicate_rows = 0 AS passed
FROM curated
GROUP BY load_date
