payload_items AS (
    SELECT payload_id, CASE WHEN json_valid(payload) THEN try_cast(payload::JSON AS JSON[]) END AS items
    FROM handoff_payloads
),
readable_payloads AS (
    SELECT * FROM payload_items WHERE len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
),
objects AS (
    SELECT payload_id, generate_subscripts(items, 1)::INT AS pos, unnest(items) AS item FROM readable_payloads
),
records AS (
    SELECT payload_id, pos,
           CASE WHEN json_type(item->'date') LIKE '%BIGINT' THEN epoch_ms((item->>'date')::BIGINT)::DATE END AS date,
           CASE WHEN json_type(item->'ticker') = 'VARCHAR' THEN item->>'ticker' END AS ticker,
           try_cast((item->'open')::VARCHAR AS DOUBLE) AS open, try_cast((item->'high')::VARCHAR AS DOUBLE) AS high,
           try_cast((item->'low')::VARCHAR AS DOUBLE) AS low, try_cast((item->'close')::VARCHAR AS DOUBLE) AS close,
           coalesce(CASE
               WHEN regexp_full_match(trim(item->>'volume'), '[+-]?\d+') THEN try_cast(item->>'volume' AS BIGINT)
               ELSE try_cast(trunc(try_cast(item->>'volume' AS DOUBLE)) AS BIGINT)
           END, 0) AS volume,
           CASE WHEN json_type(item->'load_ts') = 'VARCHAR' THEN item->>'load_ts' END AS load_ts
    FROM objects
),
payload_statuses AS (
    SELECT payload_id, load_date, CASE
        WHEN coalesce(payload, '') = '' THEN 'no_data'
        WHEN items IS NULL THEN 'unreadable'
        WHEN len(items) = 0 THEN 'no_rows'
        WHEN list_has_all(
            flatten([json_keys(item) FOR item IN items]),
            ['date', 'ticker', 'open', 'high', 'low', 'close', 'volume', 'load_ts']
        ) THEN 'loaded'
        ELSE 'missing_columns'
    END AS status
    FROM handoff_payloads LEFT JOIN readable_payloads USING (payload_id)
)
