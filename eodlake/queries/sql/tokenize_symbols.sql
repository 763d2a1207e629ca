WITH $request_symbols
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS pos, ticker
FROM tokens
WHERE NOT from_default
