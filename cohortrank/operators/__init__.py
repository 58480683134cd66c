"""Domain-independent operators that Spark lacks or that need special handling at scale.

Column names passed to these operators must be plain SQL identifiers.
"""
