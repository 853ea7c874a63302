"""Scalar helpers that take and return Spark SQL expression strings.

Strings can be used in module-level declarations, before a SparkSession exists, and work with
`selectExpr`, `where`, `F.expr` and `spark.sql`. They all compile to built-in JVM expressions.
"""
