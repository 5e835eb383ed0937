"""Column expressions that parse, validate and hash cell values, using only built-in Spark functions."""
