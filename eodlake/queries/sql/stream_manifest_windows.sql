WITH $manifests,
counted AS (
    SELECT DISTINCT body, try_cast(load_ts AS TIMESTAMPTZ) AS instant, len(requested_items) AS asked,
           len(uploaded_items) AS sent
    FROM manifests
    WHERE regexp_full_match(load_ts, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)')
)
SELECT date_trunc('hour', instant) AS hour_start, count(*) AS runs, sum(asked)::BIGINT AS requested,
       sum(sent)::BIGINT AS uploaded, count(*) FILTER (sent < asked) AS short_runs
FROM counted
WHERE instant IS NOT NULL AND asked IS NOT NULL
GROUP BY ALL
