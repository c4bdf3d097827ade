"""Promised orders and stock positions, in restarted runs, against plain loops over the records."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.test_streaming import write_parts
from tidemark.plans import topics
from tidemark.streaming import shelf
from tidemark.streaming.position import run_position

ARRIVAL = ("timestamp", "topic", "partition", "offset")
FOLDERS = pytest.mark.parametrize("table", ["sf_small", "odd_dir"])


def run_in_parts(run, spark, folder, names, scratch, parts=3):
    """The result after the last of several runs, each of which finds later records than the one before."""
    tables = [pq.read_table(f"{folder}/{name}_records.parquet") for name in names]
    times = sorted(t for table in tables for t in table["timestamp"].to_pylist())
    bounds = [times[0], *[times[len(times) * i // parts] for i in range(1, parts)], None]
    for i in range(parts):
        for name, table in zip(names, tables):
            inside = pc.greater_equal(table["timestamp"], bounds[i])
            if bounds[i + 1] is not None:
                inside = pc.and_(inside, pc.less(table["timestamp"], bounds[i + 1]))
            write_parts(None, f"{scratch}/{name}", [table.filter(inside)], start=i)
        found = run(spark, *[f"{scratch}/{name}" for name in names], f"{scratch}/job")
    return found


def in_order(*scans):
    rows = [r.asDict(recursive=True) for scan in scans for r in scan.collect()]
    return sorted(rows, key=lambda r: [r[c] for c in ARRIVAL])


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}_records.parquet")


@FOLDERS
def test_stock_position(spark, scratch, table, request):
    folder = request.getfixturevalue(table)
    stock, orders, shelves = {}, {}, {}
    for r in in_order(topics.scan_stock(read(spark, folder, "stock"))):
        stock[r["key"]] = r["quantity"]
    for r in in_order(topics.scan_orders(read(spark, folder, "order"))):
        orders[r["key"]] = r["quantity"]
    for r in in_order(shelf.typed_log(read(spark, folder, "shelf"), shelf.SHELF)):
        shelves.setdefault(r["product"], {})[r["store"]] = r["value"] and r["value"]["units"]
    want = []
    for product in stock.keys() | shelves.keys():
        units = [u for u in shelves.get(product, {}).values() if u is not None]
        count = stock.get(product)
        if count is not None or units:
            available = None if count is None else count - (orders.get(product) or 0.0)
            want.append((product, available, len(units), float(sum(units)), (available or 0.0) + sum(units)))
    found = run_in_parts(run_position, spark, folder, ("stock", "order", "shelf"), scratch)
    assert found.columns == ["product", "available", "stores", "shelf_units", "total"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr) and want


def test_one_call_keeps_many_stores_and_products():
    """Made-up shelves of a group: one replaced, one deleted, one new."""
    import json
    from types import SimpleNamespace

    import pandas as pd

    from tidemark.streaming.position import replace_units

    rows = [("A", 1, 5, 0, 1, "7"), ("A", 1, 6, 0, 2, "9"), ("B", 1, 5, 0, 3, None), ("C", 2, 5, 0, 4, "1")]
    chunk = pd.DataFrame(rows, columns=["product", "store", "at", "partition", "offset", "units"])
    kept = []
    state = SimpleNamespace(exists=True, get=(json.dumps([["A", 1, "4"], ["B", 1, "2"], ["D", 3, "8"]]),), update=kept.append)
    (changes,) = replace_units((0,), iter([chunk]), state)
    assert changes.values.tolist() == [["A", 0, "5"], ["B", -1, "-2"], ["C", 1, "1"]]
    assert sorted(json.loads(kept[0][0])) == [["A", 1, "9"], ["C", 2, "1"], ["D", 3, "8"]]
