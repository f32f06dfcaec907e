"""Table-building and checking operators over DataFrames."""
