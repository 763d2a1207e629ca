SELECT page_id, symbols AS tickers FROM ($scrape_symbol_lists)
