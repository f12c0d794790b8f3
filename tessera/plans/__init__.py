"""Query entry points: each reads the tables under a root folder and returns a DataFrame.

Every entry takes ``(spark, root)``; ``root`` holds one Parquet dataset per
table name. Module-level ``*_SQL`` constants state the same results as DuckDB
SQL over views of those tables; the test-suite compares the two.
"""
