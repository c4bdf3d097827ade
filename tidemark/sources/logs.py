"""Decoded keyed logs: ``seq``, ``key`` and a nullable ``value`` record.

``seq`` is the arrival order, unique across the stock and the order log, and
a null ``value`` is a tombstone. The two logs are combined into one *merged
log* with the columns ``seq, key, side, stock, order``: ``side`` names the
log a row came from and exactly one of ``stock`` / ``order`` holds its value,
or neither for a tombstone. Every join and table of the package reads this
shape, so stock and orders share one shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas as S


def read_stock_log(spark: SparkSession, path: str) -> DataFrame:
    """The decoded stock log at ``path`` (Parquet)."""
    return spark.read.parquet(path).select("seq", "key", "value")


def read_order_log(spark: SparkSession, path: str) -> DataFrame:
    """The decoded order log at ``path`` (Parquet)."""
    return spark.read.parquet(path).select("seq", "key", "value")


def merge_logs(stock_log: DataFrame, order_log: DataFrame, *, keep_tombstones: bool = True) -> DataFrame:
    """Merged log of both sides; rows with a null key are dropped.

    With ``keep_tombstones=False`` null values are dropped too, which is how
    the cumulative and merged rules treat them.
    """
    stock = stock_log.where(F.col("key").isNotNull())
    order = order_log.where(F.col("key").isNotNull())
    if not keep_tombstones:
        stock = stock.where(F.col("value").isNotNull())
        order = order.where(F.col("value").isNotNull())
    stock = stock.select(
        "seq",
        "key",
        F.lit(S.SIDE_STOCK).alias("side"),
        F.col("value").alias("stock"),
        F.lit(None).cast(S.ORDER).alias("order"),
    )
    order = order.select(
        "seq",
        "key",
        F.lit(S.SIDE_ORDER).alias("side"),
        F.lit(None).cast(S.STOCK).alias("stock"),
        F.col("value").alias("order"),
    )
    return stock.unionByName(order)


def read_merged_log(spark: SparkSession, stock_path: str, order_path: str, *, keep_tombstones: bool = True) -> DataFrame:
    """Read both decoded logs and merge them (see ``merge_logs``)."""
    return merge_logs(
        read_stock_log(spark, stock_path), read_order_log(spark, order_path), keep_tombstones=keep_tombstones
    )


def save_merged_log(log: DataFrame, table: str, buckets: int, mode: str = "errorifexists") -> None:
    """Save a merged log as a table whose files each hold all records of their keys.

    Joins, totals and changelogs of such a table move no records: each task
    reads one bucket. Choose ``buckets`` so that a bucket suits one task, and
    pass ``mode="append"`` to add records that arrived later.
    """
    placed = log.repartition(buckets, "key")
    placed.write.mode(mode).bucketBy(buckets, "key").sortBy("key", "seq").saveAsTable(table)
