"""tessera: Spark-native analytics jobs for plant quality, shop warehousing,
machine telemetry, market indicators and back-tests, credit risk and
education outcomes.

Every job is a lazy ``DataFrame -> DataFrame`` plan; query entry points in
``tessera.plans`` take ``(spark, root)`` where ``root`` is a folder holding one
Parquet table per input name.
"""

__version__ = "0.1.0"
