"""Scans and sinks.

Raw tables are read with their explicit schema so that the scan never infers
types; curated tables are written partitioned so later reads prune folders;
reports are small and written unpartitioned. Writers refuse to replace an
existing folder unless asked to: jobs publish each run as a new complete
version instead, which keeps reruns and restarts idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import table_path
from tessera.sources.schemas import RAW


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read input table ``name`` under ``root`` with its fixed schema."""
    schema = schema or RAW.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage that Spark can reach."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone table; Hive-style partition folders come back as columns."""
    return spark.read.option("basePath", path).parquet(path)


def _with_broken(schema: T.StructType | None, broken: str | None) -> T.StructType | None:
    return schema if schema is None or broken is None else T.StructType([*schema.fields, T.StructField(broken, T.StringType())])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, broken: str | None = None,
             null: str = "") -> DataFrame:
    """Read (possibly gzip) CSV with a header. Types are inferred only if no schema is given.

    With a schema, ``broken`` names a column for the text of records that don't
    fit it. ``null`` stands for NULL; by default, empty text does.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE").option("nullValue", null)
    reader = reader.option("columnNameOfCorruptRecord", broken) if broken else reader
    reader = reader.schema(_with_broken(schema, broken)) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multiline: bool = True, broken: str | None = None) -> DataFrame:
    """Read (possibly gzip) JSON documents, multi-line by default; ``broken`` as in ``scan_csv``."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    reader = reader.option("columnNameOfCorruptRecord", broken) if broken else reader
    if schema is not None:
        reader = reader.schema(_with_broken(schema, broken))
    return reader.json(path)


# So many input partitions at most feed one file of a curated folder.
PARTITIONS_PER_FILE = 64


def write_curated(df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists",
                  num_partitions: int | None = None) -> None:
    """Write a curated table partitioned by ``keys``.

    Rows are hash-partitioned on the keys into an explicit number of tasks
    (the session's shuffle partitions unless given). Adaptive execution would
    merge a small shuffle into a couple of tasks that each write thousands of
    folders one after another. The rows of a folder also go apart by the group
    of ``PARTITIONS_PER_FILE`` input partitions they come from: a small input
    gives one file per folder, and a folder that holds much of a large one is
    written by many tasks.
    """
    keys = list(keys)
    if keys:
        n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        group = "input_group"
        while group in df.columns:
            group += "_"
        df = (df.withColumn(group, F.floor(F.spark_partition_id() / PARTITIONS_PER_FILE))
              .repartition(n, *keys, group).drop(group))
    df.write.mode(mode).partitionBy(*keys).parquet(path)


def publish_version(spark: SparkSession, base: str, version: str) -> None:
    """Name ``version`` as the one that readers of ``base`` should use from now on."""
    (spark.createDataFrame([(version,)], "version string").withColumn("published_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/published"))


def current_version(spark: SparkSession, base: str) -> str:
    """Folder of the version published last under ``base``."""
    published = spark.read.schema("version string, published_at timestamp").parquet(f"{base.rstrip('/')}/published")
    return published.orderBy(F.desc("published_at")).first()["version"]


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an unpartitioned report table (pass ``mode="overwrite"`` to replace)."""
    df.write.mode(mode).parquet(path)


def read_curated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Re-read a partitioned curated table with its own schema and column order.

    Giving the schema keeps partition columns at their written types instead
    of types guessed from folder names.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_counts(spark: SparkSession, tables: Iterable[tuple[str, str | DataFrame]]) -> DataFrame:
    """Verification rows: name, row count and column count of each written table.

    ``tables`` holds ``(name, path)`` pairs, or ``(name, frame)`` for a table
    already opened from its written files (its folder listing is reused).
    Each count is a distributed aggregate; the union is one small job per
    table.
    """
    frames = []
    for name, source in tables:
        df = scan_parquet(spark, source) if isinstance(source, str) else source
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.col("row_count"),
                    F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Projected extract of one source table over JDBC.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel, instead of one
    task pulling the whole table through a single connection. Only
    ``columns`` are selected, and later filters are pushed into the query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", str(lower)) \
            .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 8))
    return reader.load().select(*columns)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Append rows to a warehouse table over JDBC in batched inserts.

    Rows must already be free of key conflicts (the loaders compute what is
    new or changed before writing); ``num_partitions`` caps the number of
    concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "total_price", "order_date")


def scan_wide_orders(spark: SparkSession, fmt: str, options: dict | None = None,
                     path: str | None = None, columns: Sequence[str] = ORDER_COLUMNS,
                     latest_by: Sequence[str] = ()) -> DataFrame:
    """Orders from a wide-column store (any Spark source format): six columns, one row per order.

    A store that repeats an order across its denormalised tables returns it
    several times. The row with the greatest ``latest_by`` values is kept;
    among equals the one with the greatest other values, so a known price wins
    over a missing one.
    """
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    kept = df.groupBy("order_id").agg(F.max(F.struct(F.struct(F.lit(0), *latest_by).alias("rank"), F.struct(*columns).alias("row"))).alias("kept"))
    return kept.select("kept.row.*")
