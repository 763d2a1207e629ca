WITH $request_symbols
SELECT * FROM symbols
