"""The available-to-promise formula and the two-half envelope.

``available`` is stock quantity minus order quantity, where a missing order
counts as zero and a missing stock gives no result. Results are neither
clamped at zero nor checked against the key: the product comes from the
stock record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S


def available(stock: Column, order_quantity: Column) -> Column:
    """Projection struct ``(product, quantity)``, or null when there is no stock."""
    return F.when(
        stock.isNotNull(),
        F.struct(
            stock["product"].alias("product"),
            (stock["quantity"] - F.coalesce(order_quantity, F.lit(0.0))).alias("quantity"),
        ),
    )


def tag_stock(stock_log: DataFrame) -> DataFrame:
    """Stock records as envelopes ``(seq, key, stock, order=null)``; null keys and tombstones dropped."""
    return stock_log.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "seq", "key", F.col("value").alias("stock"), F.lit(None).cast(S.ORDER).alias("order")
    )


def tag_order(order_log: DataFrame) -> DataFrame:
    """Order records as envelopes ``(seq, key, stock=null, order)``; null keys and tombstones dropped."""
    return order_log.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "seq", "key", F.lit(None).cast(S.STOCK).alias("stock"), F.col("value").alias("order")
    )


def merge_streams(tagged_stock: DataFrame, tagged_order: DataFrame) -> DataFrame:
    """Union of both tagged inputs, every record kept."""
    return tagged_stock.unionByName(tagged_order)
