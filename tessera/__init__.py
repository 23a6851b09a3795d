"""tessera: PySpark analytics for messy commerce, learning-platform and catalog data.

The package is a set of ``DataFrame -> DataFrame`` functions with I/O at the edges:

* ``functions``  column expressions (text repair, date parsing, exact money arithmetic)
* ``operators``  reusable table operators (profiling, deduplication, key checks, scalable
  global ranking, approximate aggregates)
* ``sources``    table readers and writers (Parquet layers, CSV with faithful quoting)
* ``plans``      the business logic: shop cleaning, checked loading and analyses, the
  bronze/silver/gold learning pipeline and its reports, catalog and transaction-log jobs
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       runnable entry points taking ``(spark, data_root)``
"""

__version__ = "0.1.0"
