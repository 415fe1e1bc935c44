"""DataFrame operators: each takes and returns DataFrames and adds no driver-side loops over rows."""
