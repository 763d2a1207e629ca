WITH $bars
SELECT date, count(*) FILTER (close > previous_close) AS advancers,
       count(*) FILTER (close < previous_close) AS decliners,
       count(*) FILTER (close = previous_close) AS unchanged,
       sum(if(close > previous_close, greatest(volume, 0), 0))::BIGINT AS up_volume,
       sum(if(close < previous_close, greatest(volume, 0), 0))::BIGINT AS down_volume,
       (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS breadth_line
FROM returns
GROUP BY date
