WITH $request_symbols, $runs
SELECT * FROM run_manifests
