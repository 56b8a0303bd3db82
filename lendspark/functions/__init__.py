"""Scalar expression helpers that take and return Spark SQL strings.

A SQL string reaches the JVM in one call regardless of its size, whereas a `Column` needs several calls per
operator, and a scorecard has hundreds of operators. Data values must be embedded only through `sql.literal`.
"""
