"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOCK_LOG = "stock_log"
ORDER_LOG = "order_log"
STOCK_RECORDS = "stock_records"
ORDER_RECORDS = "order_records"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly the table's file or folder.

    Spark's file stream source takes a folder or a glob, not a single file;
    the one-character class keeps the match to this table while letting the
    source accept a table stored as one file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
