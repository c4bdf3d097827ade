"""The symmetric latest-value join of the stock and order logs and its half joins.

Stock is the left side and orders the right. Each record with a non-null key
updates its side's current value (a tombstone removes it) and yields one row
``seq, key, side, stock, order`` holding both current values just after it.
The inner, left, right and outer variants keep the rows where both, the
stock, the order or either side is current. ``custom_joiner`` hands the pair
to a caller's function that decides what to emit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.projection import available
from tidemark.operators.joins import join_with, lookup_latest, symmetric_join_merged
from tidemark.operators.keyed import plan_ranges
from tidemark.plans.atp import SYMMETRIC_JOIN_SQL
from tidemark.sources.logs import merge_logs

COLUMNS = ["seq", "key", "side", "stock", "order"]


def symmetric_join(stock_log: DataFrame, order_log: DataFrame, how: str = "all", **scan_options) -> DataFrame:
    """seq, key, side, stock, order for every record; ``how`` in all/inner/left/right/outer."""
    return symmetric_join_log(merge_logs(stock_log, order_log, keep_tombstones=True), how, **scan_options)


def symmetric_join_log(log: DataFrame, how: str = "all", **scan_options) -> DataFrame:
    """``symmetric_join`` of a merged log; one saved by ``sources.logs.save_merged_log`` is joined in place."""
    out = symmetric_join_merged(log, ["key"], ["seq"], S.SIDE_STOCK, S.SIDE_ORDER, how, **scan_options)
    return out.select(*COLUMNS)


def lookup_latest_order(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """Each stock record (tombstones too) with the order current when it arrived."""
    out = lookup_latest(
        stock_log, order_log, "key", "seq", probe_name=S.SIDE_STOCK, other_name=S.SIDE_ORDER, **scan_options
    )
    return out.select("seq", "key", "stock", "order")


def lookup_latest_stock(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """Each order record (tombstones too) with the stock record current when it arrived."""
    out = lookup_latest(
        order_log, stock_log, "key", "seq", probe_name=S.SIDE_ORDER, other_name=S.SIDE_STOCK, **scan_options
    )
    return out.select("seq", "key", "stock", "order")


def merge_half_joins(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """Stock-triggered and order-triggered half joins united; equals ``symmetric_join``."""
    ranges = plan_ranges(merge_logs(stock_log, order_log), "key", F.col("seq"), **scan_options)
    by_stock = lookup_latest_order(stock_log, order_log, ranges=ranges).withColumn("side", F.lit(S.SIDE_STOCK))
    by_order = lookup_latest_stock(stock_log, order_log, ranges=ranges).withColumn("side", F.lit(S.SIDE_ORDER))
    return by_stock.unionByName(by_order).select(*COLUMNS)


def shortfall_joiner(stock: Column, order: Column) -> Column:
    """Example joiner: emit the projection only when a current order exceeds the current stock."""
    projection = available(stock, order["quantity"])
    return F.when(
        stock.isNotNull() & order.isNotNull() & (projection["quantity"] < 0),
        F.struct(
            projection["product"].alias("product"),
            order["quantity"].alias("ordered"),
            stock["quantity"].alias("in_stock"),
            projection["quantity"].alias("quantity"),
        ),
    )


def custom_joiner(
    stock_log: DataFrame,
    order_log: DataFrame,
    joiner: Callable[[Column, Column], Column] = shortfall_joiner,
    **scan_options,
) -> DataFrame:
    """Symmetric join whose output row, and whether there is one, the joiner decides.

    ``joiner(stock, order)`` gets both current values (either may be null)
    and returns a column; rows where it is null are dropped. A struct result
    is flattened into columns after ``seq, key, side``.
    """
    joined = symmetric_join(stock_log, order_log, "all", **scan_options)
    out = join_with(joined, joiner, S.SIDE_STOCK, S.SIDE_ORDER)
    if out.schema["result"].dataType.typeName() == "struct":
        return out.select("seq", "key", "side", "result.*")
    return out


# -- reference SQL (DuckDB, over views stock_log and order_log) -------------------

SYMMETRIC_JOIN_INNER_SQL = f'SELECT * FROM ({SYMMETRIC_JOIN_SQL}) WHERE stock IS NOT NULL AND "order" IS NOT NULL'
SYMMETRIC_JOIN_LEFT_SQL = f"SELECT * FROM ({SYMMETRIC_JOIN_SQL}) WHERE stock IS NOT NULL"
SYMMETRIC_JOIN_RIGHT_SQL = f'SELECT * FROM ({SYMMETRIC_JOIN_SQL}) WHERE "order" IS NOT NULL'
SYMMETRIC_JOIN_OUTER_SQL = f'SELECT * FROM ({SYMMETRIC_JOIN_SQL}) WHERE stock IS NOT NULL OR "order" IS NOT NULL'

LOOKUP_LATEST_ORDER_SQL = f"""SELECT seq, key, stock, "order" FROM ({SYMMETRIC_JOIN_SQL}) WHERE side = 'stock'"""
LOOKUP_LATEST_STOCK_SQL = f"""SELECT seq, key, stock, "order" FROM ({SYMMETRIC_JOIN_SQL}) WHERE side = 'order'"""
MERGE_HALF_JOINS_SQL = SYMMETRIC_JOIN_SQL

CUSTOM_JOINER_SHORTFALL_SQL = f"""
SELECT seq, key, side, stock.product AS product, "order".quantity AS ordered, stock.quantity AS in_stock,
       stock.quantity - "order".quantity AS quantity
FROM ({SYMMETRIC_JOIN_SQL})
WHERE stock IS NOT NULL AND "order" IS NOT NULL AND stock.quantity - "order".quantity < 0
"""
