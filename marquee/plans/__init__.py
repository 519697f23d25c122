"""End-to-end jobs over the data set's tables.

Each module holds DataFrame-level transforms (taking and returning DataFrames)
and, for every named job, a function of ``(spark, data_dir)`` that reads the
Parquet tables under ``data_dir`` and returns the job's result.
"""
