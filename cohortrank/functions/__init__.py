"""Row-level formulas, written as Spark SQL expressions.

Each formula takes and returns SQL strings, so DataFrame plans, streams and SQL jobs share one
definition, and an expression of any length is passed to the JVM in a single call.
"""
