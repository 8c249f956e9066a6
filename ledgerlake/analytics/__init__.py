"""Analytics queries that take cleaned DataFrames and return a result DataFrame."""
