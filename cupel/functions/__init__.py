"""Scalar functions that are evaluated entirely in the JVM.

Each takes and returns Spark SQL expression strings, so it works with `selectExpr`, `where`,
`spark.sql` and `functions.expr`, and can be nested in SQL lambdas. A large expression is also sent
to the JVM in one call instead of one call per operator.
"""
