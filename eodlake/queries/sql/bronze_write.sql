WITH $landed
SELECT * EXCLUDE (bar_interval) REPLACE (if(bar_interval = '1wk', '2016-01-04T07:00:00+00:00', load_ts) AS load_ts)
FROM landed
WHERE bar_interval IN ('1d', '1wk')
QUALIFY bar_interval = max(bar_interval) OVER (PARTITION BY ticker)
