"""Available-to-promise state written as a caller-supplied fold.

``envelope_fold`` folds each product's tagged stock and order records in
arrival order into (last stock, last order) with ``operators.fold``: a
pandas step over runs of records plus a merge of consecutive run states, so
hot products are folded in parallel ranges. It computes what
``plans.tables.fold_envelopes`` computes with built-in aggregates and shows
how to plug any per-product rule into the same machinery.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas as S
from tidemark.operators.fold import keyed_fold, keyed_fold_stream
from tidemark.operators.keyed import Ranges
from tidemark.plans.tables import merged_envelopes
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

ENVELOPE_STATE = T.StructType(
    [
        T.StructField("s_present", T.BooleanType()),
        T.StructField("s_product", T.StringType()),
        T.StructField("s_checked_us", T.LongType()),
        T.StructField("s_quantity", T.DoubleType()),
        T.StructField("o_present", T.BooleanType()),
        T.StructField("o_product", T.StringType()),
        T.StructField("o_quantity", T.DoubleType()),
    ]
)
_STOCK_FIELDS = ["s_product", "s_checked_us", "s_quantity"]
_ORDER_FIELDS = ["o_product", "o_quantity"]
EMPTY = {"s_present": False, "o_present": False}


def envelope_step(state: dict | None, rows: pd.DataFrame) -> dict:
    """Each record replaces its own half and keeps the other."""
    state = dict(state or EMPTY)
    for present, fields in (("s_present", _STOCK_FIELDS), ("o_present", _ORDER_FIELDS)):
        places = rows[present].to_numpy(bool).nonzero()[0]
        if len(places):
            state.update({f: rows[f].iat[places[-1]] for f in fields} | {present: True})
    return state


def envelope_merge(earlier: dict, later: dict) -> dict:
    """The later run's halves win where it has them."""
    out = dict(earlier)
    if later.get("s_present"):
        out.update({f: later[f] for f in _STOCK_FIELDS}, s_present=True)
    if later.get("o_present"):
        out.update({f: later[f] for f in _ORDER_FIELDS}, o_present=True)
    return out


def _flat_envelopes(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    return merged_envelopes(stock_log, order_log).select(
        "seq",
        "key",
        F.col("stock").isNotNull().alias("s_present"),
        F.col("stock.product").alias("s_product"),
        F.unix_micros(F.col("stock.checkedAt")).alias("s_checked_us"),
        F.col("stock.quantity").alias("s_quantity"),
        F.col("order").isNotNull().alias("o_present"),
        F.col("order.product").alias("o_product"),
        F.col("order.quantity").alias("o_quantity"),
    )


def _envelope_columns(folded: DataFrame) -> DataFrame:
    return folded.select(
        "key",
        F.when(
            F.col("s_present"),
            F.struct(
                F.col("s_product").alias("product"),
                F.timestamp_micros("s_checked_us").alias("checkedAt"),
                F.col("s_quantity").alias("quantity"),
            ),
        ).cast(S.STOCK).alias("stock"),
        F.when(F.col("o_present"), F.struct(F.col("o_product").alias("product"), F.col("o_quantity").alias("quantity")))
        .cast(S.ORDER)
        .alias("order"),
    )


def envelope_fold(stock_log: DataFrame, order_log: DataFrame, **fold_options) -> DataFrame:
    """key, stock, order per product, by the caller-fold machinery."""
    folded = keyed_fold(
        _flat_envelopes(stock_log, order_log), "key", "seq", envelope_step, ENVELOPE_STATE,
        zero=EMPTY, merge=envelope_merge, **fold_options,
    )
    return _envelope_columns(folded)


def envelope_fold_updates(stock_log: DataFrame, order_log: DataFrame, ranges: Ranges | None = None) -> DataFrame:
    """The envelope fold on streaming logs: key, stock, order per touched product and micro-batch."""
    folded = keyed_fold_stream(
        _flat_envelopes(stock_log, order_log), "key", "seq", envelope_step, ENVELOPE_STATE, zero=EMPTY,
        merge=envelope_merge, ranges=ranges,
    )
    return _envelope_columns(folded)
