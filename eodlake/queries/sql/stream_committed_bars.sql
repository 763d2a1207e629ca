WITH $curated, $manifests
SELECT * FROM curated SEMI JOIN claims USING (load_ts, ticker)
