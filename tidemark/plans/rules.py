"""The three available-to-promise rules, written as keyed measures.

Each rule is a list of measures over a merged log (``seq``/arrival order,
``key``, ``side``, ``stock``, ``order``) plus a projection of the final
state. Because the measures are associative, the same rule gives the
snapshot (``summarize``), the changelog (``running``) and the streaming
aggregate.

* cumulative: the stock record with the greatest ``checkedAt`` (ties to the
  later arrival) minus the sum of all orders. Tombstones are ignored.
* merged: the last arrived stock minus the last arrived order. Tombstones
  are ignored.
* symmetric: the current stock minus the current order, where a tombstone
  removes its side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.projection import available
from tidemark.operators.joins import latest
from tidemark.operators.keyed import SUM, Measure, total, total_of


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in order]


def cumulative(order: Sequence[str] = ("seq",)) -> list[Measure]:
    """Most recently checked stock (``best``) and the order total (``ordered``, ``n_orders``)."""
    return [
        latest(
            "best",
            F.col("stock"),
            [F.col("stock.checkedAt"), *_order_cols(order)],
            F.col("stock").isNotNull(),
        ),
        *total("ordered", F.col("order.quantity")),
        Measure("n_orders", SUM, F.when(F.col("order").isNotNull(), F.lit(1).cast("long"))),
    ]


def merged(order: Sequence[str] = ("seq",)) -> list[Measure]:
    """Last arrived stock (``s``) and last arrived order (``o``), tombstones skipped."""
    oc = _order_cols(order)
    return [
        latest("s", F.col("stock"), oc, F.col("stock").isNotNull()),
        latest("o", F.col("order"), oc, F.col("order").isNotNull()),
    ]


def symmetric(order: Sequence[str] = ("seq",)) -> list[Measure]:
    """Current stock (``s``) and current order (``o``); a tombstone wins and removes the side."""
    oc = _order_cols(order)
    return [
        latest("s", F.col("stock"), oc, F.col("side") == F.lit(S.SIDE_STOCK)),
        latest("o", F.col("order"), oc, F.col("side") == F.lit(S.SIDE_ORDER)),
    ]


def cumulative_projection() -> Column:
    return available(F.col("best.v"), total_of("ordered"))


def last_values_projection() -> Column:
    """Projection of the merged and symmetric states."""
    return available(F.col("s.v"), F.col("o.v.quantity"))
