"""League tables, checks and analyses. Each takes curated DataFrames and returns a DataFrame."""
