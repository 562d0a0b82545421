"""Table-in, table-out operators on DataFrames."""
