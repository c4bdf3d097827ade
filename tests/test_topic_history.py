"""Reports over the topics' history, the topic-to-topic job and the shelf-value join, against plain replays."""

import json
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tests.test_streaming import cut_pair, write_parts
from tidemark import schemas as S
from tidemark.plans import jobs, topics
from tidemark.session import new_run_dir
from tidemark.streaming import jobs as streams
from tidemark.streaming.shelf import run_shelf_value

PROJECTION = ["key", "product", "quantity"]
ARRIVAL = ("timestamp", "topic", "partition", "offset")


@pytest.fixture(scope="module")
def projections(spark, sf_small):
    """The symmetric projections and the create time of each coordinate."""
    times = {}
    for name in ("stock_records", "order_records"):
        for r in pq.read_table(f"{sf_small}/{name}.parquet").to_pylist():
            times[r["topic"], r["partition"], r["offset"]] = r["timestamp"]
    rows = jobs.atp_symmetric_topics(spark, sf_small).collect()
    return sorted(rows, key=lambda r: (times[tuple(r[:3])], *r[:3]))


def test_last_day_of_the_history_is_the_current_projection(spark, sf_small):
    history = jobs.atp_daily_history(spark, sf_small).cache()
    assert spark_rows(history.where("next_day IS NULL"), PROJECTION) == spark_rows(jobs.atp_cumulative_topics(spark, sf_small))
    days = {(r["key"], r["day"]) for r in history.collect()}
    assert len(days) == history.count()
    assert all((r["key"], r["next_day"]) in days for r in history.where("next_day IS NOT NULL").collect())


def test_retractions_leave_the_current_snapshot(spark, sf_small, projections):
    held = {r["key"]: tuple(r[c] for c in PROJECTION) for r in projections}
    current = {r["key"] for r in jobs.atp_symmetric_topics_snapshot(spark, sf_small).collect()}
    stale = jobs.retract_stale_projections(spark, sf_small).collect()
    assert sorted(tuple(r[:3]) for r in stale) == sorted(v for k, v in held.items() if k not in current)


def test_as_of_the_end_is_the_snapshot(spark, sf_small):
    s, o = (spark.read.parquet(f"{sf_small}/{n}_records.parquet") for n in ("stock", "order"))
    end = topics.atp_symmetric_topics_as_of(s, o, F.lit("2100-01-01 00:00:00 UTC").cast("timestamp"))
    assert spark_rows(end) == spark_rows(topics.atp_symmetric_topics_snapshot(s, o))


def test_streamed_left_join_gives_the_cumulative_projection(spark, sf_small):
    joined = streams.stream_table_left_join_topics(spark, sf_small)
    got = joined.selectExpr("key", "stock_product", "stock_quantity - coalesce(order_quantity, 0)")
    assert spark_rows(got) == spark_rows(jobs.atp_cumulative_topics(spark, sf_small), PROJECTION)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 40])
def test_discrepancies_equal_a_plain_sum(spark, sf_small, chunk_rows):
    s, o = (spark.read.parquet(f"{sf_small}/{n}_records.parquet") for n in ("stock", "order"))
    counts, orders = {}, {}
    for r in sorted(topics.scan_stock(s).where("NOT tombstone").collect(), key=lambda r: [r[c] for c in ARRIVAL]):
        counts.setdefault(r["key"], {})[r["checked_at"]] = r["quantity"]
    for r in topics.scan_orders(o).where("NOT tombstone").collect():
        orders.setdefault(r["key"], []).append((r["timestamp"], r["quantity"]))
    want = {}
    for key, held in counts.items():
        times = sorted(held)
        for before, at in zip(times, times[1:]):
            ordered = math.fsum(q for t, q in orders.get(key, []) if before < t <= at)
            want[key, at] = (held[at], before, held[before], ordered, held[at] - held[before] + ordered)
    got = {(r["key"], r["checked_at"]): tuple(r[2:]) for r in topics.count_discrepancies(s, o, chunk_rows=chunk_rows).collect()}
    assert got.keys() == want.keys() and any(w[3] for w in want.values())
    for k, row in want.items():
        assert got[k][1] == row[1] and [got[k][i] for i in (0, 2, 3, 4)] == pytest.approx([row[i] for i in (0, 2, 3, 4)], abs=1e-6)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 100])
def test_repartitioned_topics_keep_each_product_together_and_in_order(spark, sf_small, chunk_rows):
    s, o = (spark.read.parquet(f"{sf_small}/{n}_records.parquet") for n in ("stock", "order"))
    new = topics.repartition_topics(s, o, 12, chunk_rows=chunk_rows).cache()
    old = topics.dedupe_landed_records(s, o)
    same = ["topic", "key", "value", "timestamp", "timestampType"]
    assert spark_rows(new, ["source_partition", "source_offset", *same]) == spark_rows(old, ["partition", "offset", *same])
    assert topics.copartition_violations(new.where("topic = 'stock-stream'"), new.where("topic = 'order-stream'")).count() == 0
    rows = sorted(new.collect(), key=lambda r: (r["topic"], r["partition"], r["offset"]))
    assert {r["partition"] for r in rows} == set(range(12))
    for a, b in zip(rows, rows[1:]):
        if (a["topic"], a["partition"]) == (b["topic"], b["partition"]):
            assert b["offset"] == a["offset"] + 1
            assert (a["timestamp"], a["source_partition"], a["source_offset"]) < (b["timestamp"], b["source_partition"], b["source_offset"])


def whole(v):
    return type(v) is int


def text(v):
    return type(v) is str


def number(v):
    return type(v) in (int, float) and math.isfinite(v)


def texts(v):
    return type(v) is list and all(map(text, v))


def parsed(raw, fields):
    """The object in ``raw``, or None unless every field passes its test."""
    try:
        value = json.loads(raw.decode())
    except ValueError:
        return None
    return value if isinstance(value, dict) and all(test(value.get(k)) for k, test in fields.items()) else None


def test_shelf_value_equals_a_replay_across_a_restart(spark, sf_small):
    tables = [pq.read_table(f"{sf_small}/{n}_records.parquet") for n in ("shelf", "price")]
    events = {}
    for side, fields in enumerate(({"units": whole, "bins": texts}, {"amount": number, "currency": text})):
        for r in tables[side].to_pylist():
            key = r["key"] and parsed(r["key"], {"store": whole, "product": text})
            value = r["value"] and parsed(r["value"], fields)
            if key and (value or r["value"] is None):
                events[tuple(r[c] for c in ARRIVAL)] = side, (key["store"], key["product"]), value
    state, want = {}, []
    for at, (side, key, value) in sorted(events.items(), key=lambda e: e[0]):
        state.setdefault(key, [None, None])[side] = value
        shelf, price = state[key]
        if shelf and price:
            want.append((*at[1:], *key, shelf["units"], shelf["bins"], price["amount"], price["currency"]))
    run = new_run_dir(spark, "test")
    cuts = cut_pair(*tables, "timestamp", 2)
    for i in range(2):
        for name, parts in zip(("shelf", "price"), cuts):
            write_parts(None, f"{run}/in/{name}", [parts[i]], start=i)
        got = run_shelf_value(spark, f"{run}/in/shelf", f"{run}/in/price", f"{run}/work")
    assert sorted(tuple(r)[:-1] for r in got.collect()) == sorted(want)


def made_up_topics(spark):
    """One record of each topic, made up for the test."""
    key, at = b'{"product":"A"}', datetime(2026, 5, 4)
    stock, order = b'{"product":"A","checkedAt":1,"quantity":5}', b'{"product":"A","quantity":2}'
    return (
        spark.createDataFrame([(key, stock, "stock-stream", 0, 0, at, 0)], S.TOPIC_RECORD),
        spark.createDataFrame([(key, order, "order-stream", 0, 0, at, 0)] * 2, S.TOPIC_RECORD),
    )


def test_a_snapshot_moves_no_record_before_it_is_combined(spark):
    now = topics.atp_symmetric_topics_as_of(*made_up_topics(spark), F.lit("2026-05-18 00:00:00 UTC").cast("timestamp"))
    plan = now._jdf.queryExecution().toString()
    assert "hashpartitioning(key" in plan and "hashpartitioning(topic" not in plan
    assert [tuple(r) for r in now.collect()] == [("A", "A", 3.0)]


def test_repartitioning_parses_each_key_once(spark):
    # The made-up tables are local, so their plan is read before it is computed on the spot.
    new = topics.repartition_topics(*[t.repartition(1) for t in made_up_topics(spark)], 12)
    assert new._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 2
    assert sorted((r["topic"], r["offset"]) for r in new.collect()) == [("order-stream", 0), ("stock-stream", 0)]
