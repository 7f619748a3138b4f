"""DataFrame-to-DataFrame operators; each processes all tickers in one plan."""
