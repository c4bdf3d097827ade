"""The golden trace: fifteen records that separate the three rules and the four join types.

The rows are made up for the tests. Quantities are multiples of 0.25 so that
sums are exact in any order; checkedAt is in epoch milliseconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from tidemark import schemas as S

# seq, key, side, checkedAt (ms), quantity, product; None quantity = tombstone
TRACE = [
    (1, "A", "order", None, 3.0, "A"),
    (2, "A", "stock", 2000, 10.0, "A"),
    (3, "A", "order", None, 4.0, "A"),
    (4, "A", "stock", 1000, 50.0, "A"),
    (5, "A", "stock", 2000, 20.0, "A"),
    (6, "A", "order", None, None, "A"),
    (7, "A", "stock", None, None, "A"),
    (8, "A", "order", None, 30.0, "A"),
    (9, "A", "stock", 3000, 25.0, "A"),
    (10, "B", "stock", 1000, 7.0, "B"),
    (11, "C", "order", None, 5.0, "C"),
    (12, "D", "stock", 1000, 8.0, "d-label"),
    (13, "D", "order", None, -2.0, "other"),
    (14, "E", "stock", 1000, 9.0, "E"),
    (15, "E", "stock", None, None, "E"),
]

Q1_CHANGES = {2: 7, 3: 3, 4: 3, 5: 13, 8: -17, 9: -12, 10: 7, 12: 8, 13: 10, 14: 9}
Q2_CHANGES = {2: 7, 3: 6, 4: 46, 5: 16, 8: -10, 9: -5, 10: 7, 12: 8, 13: 10, 14: 9}
Q3_CHANGES = {2: 7, 3: 6, 4: 46, 5: 16, 6: 20, 9: -5, 10: 7, 12: 8, 13: 10, 14: 9}
Q1_SNAPSHOT = {"A": -12, "B": 7, "D": 10, "E": 9}
Q2_SNAPSHOT = {"A": -5, "B": 7, "D": 10, "E": 9}
Q3_SNAPSHOT = {"A": -5, "B": 7, "D": 10}
JOIN_SEQS = {
    "all": set(range(1, 16)),
    "inner": {2, 3, 4, 5, 9, 13},
    "left": {2, 3, 4, 5, 6, 9, 10, 12, 13, 14},
    "right": {1, 2, 3, 4, 5, 8, 9, 11, 13},
    "outer": set(range(1, 16)) - {7, 15},
}


def _ts(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


def stock_rows(trace=TRACE):
    out = []
    for seq, key, side, checked, qty, product in trace:
        if side == "stock":
            out.append((seq, key, None if qty is None else (product, _ts(checked), qty)))
    return out


def order_rows(trace=TRACE):
    out = []
    for seq, key, side, _, qty, product in trace:
        if side == "order":
            out.append((seq, key, None if qty is None else (product, qty)))
    return out


def logs(spark, trace=TRACE):
    return (
        spark.createDataFrame(stock_rows(trace), S.STOCK_LOG),
        spark.createDataFrame(order_rows(trace), S.ORDER_LOG),
    )
