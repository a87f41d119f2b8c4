"""Reports on job offers and data collection. Each report takes DataFrames and returns a DataFrame."""
