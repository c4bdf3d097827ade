"""Repaired records, look-alike product codes and the upgrade of a running job, against plain replays."""

import json
import math
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tests.test_streaming import cut_pair, write_parts
from tidemark.functions.codec import repair_order, repair_stock
from tidemark.plans import jobs, topics
from tidemark.plans.alike import common_form
from tidemark.streaming.upgrade import current_values, run_upgraded

ARRIVAL = ("timestamp", "topic", "partition", "offset")


def records(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}_records.parquet") for name in ("stock", "order")]


def test_only_certain_values_are_repaired(spark):
    """The broken values are made up for the test."""
    orders = {
        '{"product":"a","quantity":"12.50"}': 12.5, '{"quantity":"-3e2","product":"a"}': -300.0, '{"product":"a","quantity":4}': 4.0,
        '{"product":"a","quantity":" 1"}': None, '{"product":"a","quantity":"1\\n"}': None, '{"product":"a","quantity":"01"}': None,
        '{"product":"a","quantity":"1e999"}': None, '{"product":"a","quantity":"NaN"}': None, '{"product":1,"quantity":"1"}': None,
        '{"product":"a","quantity":true}': None, '{"product":"a"}': None, '{"product":"a","quantity":"1"': None, '[1]': None,
    }
    rows = spark.createDataFrame([(v.encode(),) for v in orders], "raw binary").select("raw", repair_order(F.col("raw")).alias("v")).collect()
    assert {r["raw"].decode(): r["v"] and r["v"]["quantity"] for r in rows} == orders
    times = {
        '"2026-02-28T23:59:59Z"': 1772323199000, "1772323199000": 1772323199000, '"2026-02-29T00:00:00Z"': None, '"2026-01-01T24:00:00Z"': None,
        '"2026-01-01T00:00:00+00:00"': None, '"1772323199000"': None, "1.5": None, '"0000-01-01T00:00:00Z"': None, "null": None,
    }
    raw = [(t, f'{{"product":"a","checkedAt":{t},"quantity":"1"}}'.encode()) for t in times]
    got = spark.createDataFrame(raw, "t string, raw binary").select("t", F.unix_millis(repair_stock(F.col("raw"))["checkedAt"]).alias("ms"))
    assert {r["t"]: r["ms"] for r in got.collect()} == times


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
def test_replayed_quarantine_equals_a_plain_replay(spark, table, request):
    folder = request.getfixturevalue(table)
    stock, orders = records(spark, folder)
    counts, sold, repaired = {}, {}, {}
    for r in topics.scan_stock(stock).where("NOT tombstone").collect():
        counts.setdefault(r["key"], []).append((r["checked_at"], *[r[c] for c in ARRIVAL], r["product"], r["quantity"]))
    for r in topics.scan_orders(orders).where("NOT tombstone").collect():
        sold.setdefault(r["key"], []).append(r["quantity"])
    old = {k: max(v)[-1] - math.fsum(sold.get(k, [])) for k, v in counts.items()}
    when = {tuple(r[1:]): r[0] for r in stock.unionByName(orders).select(*ARRIVAL).collect()}
    for r in topics.quarantine_malformed(stock, orders).where("reason = 'value'").collect():
        try:
            key, v = json.loads(r["key"])["product"], json.loads(r["value"].decode())
            quantity = v["quantity"] if type(v["quantity"]) in (int, float) else float(json.loads(v["quantity"]))
            if type(v["product"]) is not str:
                continue
            place = r["topic"], r["partition"], r["offset"]
            if r["topic"] == "stock-stream":
                at = v["checkedAt"]
                at = at / 1000 if type(at) is int else datetime.strptime(at, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc).timestamp()
                counts.setdefault(key, []).append((datetime.fromtimestamp(at), when[place], *place, v["product"], quantity))
            else:
                sold.setdefault(key, []).append(quantity)
        except (ValueError, KeyError, TypeError):
            continue
        repaired[key] = repaired.get(key, 0) + 1
    want = {k: (max(counts[k])[-2], max(counts[k])[-1] - math.fsum(sold.get(k, [])), old.get(k), n) for k, n in repaired.items() if k in counts}
    got = {r["key"]: tuple(r)[1:] for r in jobs.replay_quarantine(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert (got[k][0], got[k][3]) == (row[0], row[3]) and got[k][1:3] == pytest.approx(row[1:3], abs=1e-6)


def test_common_form():
    same = [("Straße", "\u00a0STRASSE\u3000"), ("\u00c5", "a\u030a"), ("\u212b", "\u00e5"), ("\u1fb3", "\u0391\u0399")]
    assert all(common_form(a) == common_form(b) for a, b in same)
    assert len({common_form(c) for c in ("a b", "ab", "\u00e1 b", "a  b", "\x1fab")}) == 5


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
def test_look_alikes_equal_a_comparison_of_all_codes(spark, table, request):
    folder = request.getfixturevalue(table)
    stock, orders = records(spark, folder)
    n = [{r["key"]: r["count"] for r in scan.where("NOT tombstone").groupBy("key").count().collect()} for scan in (topics.scan_stock(stock), topics.scan_orders(orders))]
    forms = {k: common_form(k) for k in n[0].keys() | n[1].keys()}
    want = {}
    for k, form in forms.items():
        alike = sorted((o for o in forms if o != k and forms[o] == form), key=str.encode)
        if alike:
            want[k] = (alike, n[0].get(k, 0), n[1].get(k, 0), k in n[1] and k not in n[0] and any(o in n[0] for o in alike))
    assert {r["key"]: tuple(r)[1:] for r in jobs.look_alike_products(spark, folder).collect()} == want


def test_upgraded_job_continues_the_old_one(spark, sf_small, scratch):
    stock, orders = records(spark, sf_small)
    tables = [pq.read_table(f"{sf_small}/{name}_records.parquet") for name in ("stock", "order")]
    middle = sorted(t for table in tables for t in table["timestamp"].to_pylist())[sum(t.num_rows for t in tables) // 3]
    cut = F.lit(middle).cast("timestamp")
    current_values(stock, orders, cut).write.parquet(f"{scratch}/saved")
    for i, parts in enumerate(zip(*cut_pair(*tables, "timestamp", 2))):  # the new job stops after each half
        for name, part in zip(("stock", "order"), parts):
            write_parts(None, f"{scratch}/{name}", [part], start=i)
        got = run_upgraded(spark, f"{scratch}/saved", f"{scratch}/stock", f"{scratch}/order", cut, f"{scratch}/job")
    later = stock.unionByName(orders).where(F.col("timestamp") > cut).select("topic", "partition", "offset")
    want = topics.atp_symmetric_topics(stock, orders).join(later, ["topic", "partition", "offset"], "semi")
    assert spark_rows(got) == spark_rows(want) and got.count() > 0
