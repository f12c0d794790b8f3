"""Shared pieces of the corpus operators: reading, intermediate tables, words."""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.session import new_run_dir, table_path

_LETTERS = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalnum())
_PLAIN = _LETTERS.translate(bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Input table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the cluster's shared folder and read again.

    Cuts the lineage, survives lost executors, and gives the planner the
    table's true size, by which it decides whether a join may broadcast it.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of columns given as in SQL."""
    return to_arrow_schema(StructType.fromDDL(columns))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def lower_ascii(text: bytes) -> bytes:
    """``text`` with A-Z in lower case; other characters are kept."""
    return text.translate(_LETTERS)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_PLAIN).split()
