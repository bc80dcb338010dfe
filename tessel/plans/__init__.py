"""Whole jobs over the shop's raw tables: listings, reviews, music and products.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
raw tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that persist
tables or exports write below a fresh run folder in the shared checkpoint
root unless the caller passes a ``TableStore``.
"""
