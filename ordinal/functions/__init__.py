"""Spark SQL expression builders. Each returns a SQL string for use in `selectExpr`, `where` or `expr`."""
