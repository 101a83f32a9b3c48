"""Ready-to-run jobs. Each takes a SparkSession and a folder of source tables, and returns a DataFrame.

The folder contains ``<table>.parquet`` for each table in ``schemas.SOURCES`` that the job reads: a year-end
batch, plus the next quarter's batch as delta tables. Jobs that write tables use a new warehouse in the
session's checkpoint directory, so they can run at any time without affecting a live warehouse.

Where a job can be expressed in SQL, ``sql/<job>.sql`` holds the DuckDB equivalent, and the tests compare the two.
"""
