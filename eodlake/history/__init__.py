"""Change history and point-in-time views of bars, tickers and index constituents."""
