"""Table-level operators of the report, each a DataFrame to DataFrame step."""
