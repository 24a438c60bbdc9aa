"""Column expressions that do not depend on the session's time zone or ANSI mode.

The larger ones take column names and are written in Spark SQL, so building each takes a single JVM call.
"""
