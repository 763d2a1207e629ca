defaulted AS (
    SELECT request_id, run_ts, coalesce(start_date, '2010-10-08') AS start_text,
           coalesce(end_date, '2015-10-09') AS end_text, coalesce(bar_interval, '1d') AS bar_interval
    FROM ingest_requests
),
runs AS (
    SELECT *, try_cast(start_text AS DATE) AS start_date, try_cast(end_text AS DATE) AS end_date,
           run_ts::DATE AS load_date,
           replace(strftime(run_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS load_ts
    FROM defaulted
    WHERE strftime(start_date, '%Y-%m-%d') = start_text AND strftime(end_date, '%Y-%m-%d') = end_text
),
fetched AS (
    SELECT f.*, request_id, run_ts, load_ts, load_date
    FROM runs JOIN symbols USING (request_id) JOIN price_feed f USING (ticker, bar_interval)
    WHERE f.date::DATE >= start_date AND f.date::DATE < end_date
),
run_manifests AS (
    SELECT request_id, load_date, load_ts,
           coalesce(string_agg(ticker, ',' ORDER BY pos), '') AS tickers,
           coalesce(string_agg(ticker, ',' ORDER BY pos) FILTER (found), '') AS uploaded,
           start_text AS start_date, end_text AS end_date, bar_interval,
           row_number() OVER (PARTITION BY load_date ORDER BY run_ts DESC, request_id DESC) = 1 AS kept
    FROM runs
    LEFT JOIN symbols USING (request_id)
    LEFT JOIN (SELECT DISTINCT request_id, ticker, true AS found FROM fetched) USING (request_id, ticker)
    GROUP BY request_id, load_date, load_ts, start_text, end_text, bar_interval, run_ts
)
