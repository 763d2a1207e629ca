documents AS (
    SELECT body, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM load_manifests
),
manifests AS (
    SELECT body, document->>'load_ts' AS load_ts,
           CASE WHEN json_type(document->'tickers') = 'ARRAY' THEN (document->'tickers')::JSON[] END AS requested_items,
           (document->'uploaded')::JSON[] AS uploaded_items,
           [item->>'' FOR item IN requested_items IF json_type(item) = 'VARCHAR'] AS requested,
           [item->>'' FOR item IN uploaded_items IF json_type(item) = 'VARCHAR'] AS uploaded
    FROM documents
    WHERE json_type(document->'load_ts') = 'VARCHAR' AND json_type(document->'uploaded') = 'ARRAY'
),
claims AS (
    SELECT DISTINCT load_ts, unnest(uploaded) AS ticker FROM manifests
)
