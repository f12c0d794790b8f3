"""Readers and writers: raw tables with explicit schemas, curated and report sinks, JDBC and other stores."""

from tessera.sources.io import (
    current_version,
    path_exists,
    publish_version,
    read_curated,
    read_table,
    scan_csv,
    scan_jdbc,
    scan_json,
    scan_parquet,
    scan_wide_orders,
    table_counts,
    write_curated,
    write_jdbc,
    write_report,
)
