"""Reports on data cleaning, prices and rankings. Each report returns a DataFrame."""
