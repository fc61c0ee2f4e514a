"""Column expressions shared by the operators. All are native to Spark and work on streaming DataFrames."""
