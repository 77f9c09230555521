"""Scalar helpers that take and return Spark SQL expression strings, so they are composable and run in the JVM."""
