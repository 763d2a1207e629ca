request_text AS (
    SELECT * REPLACE (
        coalesce(nullif(tickers, ''), (SELECT string_agg(ticker, ',' ORDER BY pos) FROM default_symbols), '') AS tickers
    ), coalesce(ingest_requests.tickers, '') = '' AS from_default
    FROM ingest_requests
),
-- DuckDB upper-cases one letter at a time, whereas Unicode turns ß into SS.
tokens AS (
    SELECT request_id, from_default, place,
           upper(regexp_replace(replace(token, 'ß', 'ss'), '\A[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+\z', '',
               'g')) AS ticker
    FROM (
        SELECT request_id, from_default, unnest(string_split(tickers, ',')) AS token,
               generate_subscripts(string_split(tickers, ','), 1) AS place
        FROM request_text
    )
    WHERE ticker <> ''
),
symbols AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY min(place))::INT AS pos, ticker, from_default
    FROM tokens
    GROUP BY request_id, ticker, from_default
)
