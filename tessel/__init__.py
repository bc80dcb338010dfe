"""tessel: turn messy shop record files into clean tables and reports on Spark.

The package is a set of composable ``DataFrame -> DataFrame`` operators
(``tessel.operators``), file readers and writers (``tessel.sources``), column
expressions (``tessel.functions``), whole jobs over the shop's six raw tables
(``tessel.plans``) and their continuous variants (``tessel.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
