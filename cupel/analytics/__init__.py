"""Reports over the data lake zones and run logs. Each takes DataFrames and returns a DataFrame."""
