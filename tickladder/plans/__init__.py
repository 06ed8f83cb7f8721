"""Jobs and reports, each exposed as a function of a SparkSession and an input directory.

A plan that writes output gets a new directory under `spark.checkpoint.dir`, runs its job there to
completion, and returns the output. Each module has a companion `_sql` module with equivalent
DuckDB queries, which the tests use as an independent reference.
"""
