"""Query jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one Parquet file per named table. Jobs that
have an exact relational statement also carry it as SQL text (DuckDB dialect)
for cross-checking results.
"""
