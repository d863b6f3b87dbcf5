"""Reports and indicators. Each function takes DataFrames and returns a DataFrame without writing to any table."""
