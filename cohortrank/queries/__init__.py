"""Entry points for every analysis and job, each callable as ``function(spark, data_dir)``.

The data directory contains one ``<table>.parquet`` per table in ``cohortrank.sources.schemas``.
Queries write their output to a new path under the shared working directory unless the caller
specifies another location.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a simple
DuckDB reference query. It shares no formulas with the Spark code, and the tests compare the two.
"""
