"""Reading the marketplace export tables from a folder of Parquet files.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Headers are
trimmed of spaces on read; every measure stays text until a report parses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcover.operators.validation import trim_column_names

SALES = "sales_report"
MASTER = "product_master"
INVENTORY = "inventory_export"
FILES = "export_files"
ARCHIVE = "sales_archive"
ARCHIVE_FILES = "archive_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One export table of ``data_dir`` as it is now, headers trimmed."""
    return trim_column_names(spark.read.parquet(table_path(data_dir, name)))


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sales feed, product master and raw listings of ``data_dir``."""
    return (read_table(spark, data_dir, SALES), read_table(spark, data_dir, MASTER),
            read_table(spark, data_dir, INVENTORY))
