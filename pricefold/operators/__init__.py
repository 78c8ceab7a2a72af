"""DataFrame operators: cleaning, rollups, watchlist selection, reports, search, quality checks."""
