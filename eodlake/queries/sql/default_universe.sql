WITH $request_symbols
SELECT request_id, pos, ticker FROM symbols WHERE from_default
