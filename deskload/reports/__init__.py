"""Reports on help desk scores and tickets. Each report is a function that takes DataFrames and returns a DataFrame."""
