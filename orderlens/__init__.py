"""orderlens: batch and streaming sales analytics on Apache Spark.

Subpackages:

* ``functions`` - column expressions (date parsing, number coercion, rounding, seeded draws)
* ``sources``   - declared-schema table reads, CSV and Parquet folders, catalog tables
* ``operators`` - DataFrame operators (cleaning, profiling, reports, marts, quality, models)
* ``plans``     - end-to-end jobs that write their outputs
* ``streaming`` - Structured Streaming jobs over the order feed
* ``queries``   - one function per named query, taking ``(spark, data_dir)``
* ``queries_sql`` - answer SQL (DuckDB dialect) for the queries with an exact result
* ``session``   - session settings, shared output and checkpoint folders
"""

__version__ = "0.1.0"
