"""Streams equal batch, however the input is cut into micro-batches and across restarts."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import spark_rows
from tidemark.plans import atp, tables, topics
from tidemark.streaming import jobs as SJ

PARTS = 4


def write_parts(table: pa.Table, folder: str, parts: list[pa.Table], start: int = 0):
    """Write each part as its own file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def cut_by(table: pa.Table, column: str, parts: int) -> list[pa.Table]:
    t = table.sort_by(column)
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    return [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def cut_pair(a: pa.Table, b: pa.Table, column: str, parts: int) -> tuple[list[pa.Table], list[pa.Table]]:
    """Cut two tables at the same boundaries of ``column``, so batch i of both covers one range."""
    import pyarrow.compute as pc

    values = sorted(a.column(column).to_pylist() + b.column(column).to_pylist())
    n = len(values)
    bounds = [values[n * i // parts] for i in range(1, parts)]

    def cut(t):
        out = []
        lo = None
        for hi in bounds + [None]:
            mask = pa.array([True] * t.num_rows)
            if lo is not None:
                mask = pc.and_(mask, pc.greater_equal(t.column(column), lo))
            if hi is not None:
                mask = pc.and_(mask, pc.less(t.column(column), hi))
            out.append(t.filter(mask))
            lo = hi
        return out

    return cut(a), cut(b)


def shuffled(table: pa.Table, parts: int, seed: int = 5) -> list[pa.Table]:
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    t = table.take(pa.array(idx))
    n = t.num_rows
    return [t.slice(n * i // parts, n * (i + 1) // parts - n * i // parts) for i in range(parts)]


def run_in_two_legs(spark, scratch, stock_parts, order_parts, runner):
    """Feed the first half of the parts, stop, feed the rest, resume from the checkpoint."""
    src_s, src_o, work = f"{scratch}/stock", f"{scratch}/order", f"{scratch}/work"
    half = len(stock_parts) // 2
    write_parts(None, src_s, stock_parts[:half])
    write_parts(None, src_o, order_parts[:half])
    runner(src_s, src_o, work)
    write_parts(None, src_s, stock_parts[half:], half)
    write_parts(None, src_o, order_parts[half:], half)
    return runner(src_s, src_o, work)


def logs_arrow(sf):
    return pq.read_table(f"{sf}/stock_log.parquet"), pq.read_table(f"{sf}/order_log.parquet")


@pytest.mark.parametrize("rule", ["cumulative", "merged", "symmetric"])
def test_atp_stream_equals_batch(spark, sf_small, scratch, rule):
    s, o = logs_arrow(sf_small)
    if rule == "cumulative":
        sp, op = shuffled(s, PARTS), shuffled(o, PARTS, seed=9)
    else:
        sp, op = cut_pair(s, o, "seq", PARTS)
    got = run_in_two_legs(
        spark, scratch, sp, op,
        lambda a, b, w: SJ.run_atp(spark, rule, a, b, w, maxFilesPerTrigger=1),
    )
    S, O = spark.read.parquet(f"{sf_small}/stock_log.parquet"), spark.read.parquet(f"{sf_small}/order_log.parquet")
    expected = {
        "cumulative": atp.atp_cumulative,
        "merged": atp.atp_merged,
        "symmetric": atp.atp_symmetric_changes,
    }[rule](S, O)
    assert spark_rows(got, expected.columns) == spark_rows(expected)


def test_latest_by_key_stream_applies_deletes(spark, sf_small, scratch):
    s, _ = logs_arrow(sf_small)
    parts = cut_by(s, "seq", PARTS)
    src, work = f"{scratch}/stock", f"{scratch}/work"
    write_parts(None, src, parts[:2])
    SJ.run_latest_by_key(spark, src, work, maxFilesPerTrigger=1)
    write_parts(None, src, parts[2:], 2)
    got = SJ.run_latest_by_key(spark, src, work, maxFilesPerTrigger=1)
    expected = tables.latest_by_key(spark.read.parquet(f"{sf_small}/stock_log.parquet"))
    assert spark_rows(got, expected.columns) == spark_rows(expected)


def test_symmetric_join_stream_exactly_once(spark, sf_small, scratch):
    s, o = logs_arrow(sf_small)
    got = run_in_two_legs(
        spark, scratch, *cut_pair(s, o, "seq", PARTS),
        lambda a, b, w: SJ.run_symmetric_join(spark, a, b, w, maxFilesPerTrigger=1),
    )
    from tidemark.plans import joins

    S, O = spark.read.parquet(f"{sf_small}/stock_log.parquet"), spark.read.parquet(f"{sf_small}/order_log.parquet")
    expected = joins.symmetric_join(S, O)
    rows = spark_rows(got, expected.columns)
    assert len(rows) == len(set(rows))
    assert rows == spark_rows(expected)


def _records_with_late_copies(sf):
    """Topic records cut by arrival, with copies of early records landed again in the last part.

    The re-landed copies are made up for the test: exact duplicates of the first rows of the first part.
    """
    s = pq.read_table(f"{sf}/stock_records.parquet")
    o = pq.read_table(f"{sf}/order_records.parquet")
    out = []
    for parts in cut_pair(s, o, "timestamp", PARTS):
        parts[-1] = pa.concat_tables([parts[-1], parts[0].slice(0, 25)])
        out.append(parts)
    return out


@pytest.mark.parametrize("rule", ["cumulative", "merged", "symmetric"])
def test_topic_stream_equals_batch(spark, sf_small, scratch, rule):
    sp, op = _records_with_late_copies(sf_small)
    got = run_in_two_legs(
        spark, scratch, sp, op,
        lambda a, b, w: SJ.run_atp_topics(spark, rule, a, b, w, maxFilesPerTrigger=1),
    )
    S = spark.read.parquet(f"{sf_small}/stock_records.parquet")
    O = spark.read.parquet(f"{sf_small}/order_records.parquet")
    expected = {
        "cumulative": topics.atp_cumulative_topics,
        "merged": topics.atp_merged_topics,
        "symmetric": topics.atp_symmetric_topics,
    }[rule](S, O)
    assert spark_rows(got, expected.columns) == spark_rows(expected)


def test_quarantine_stream_once(spark, sf_small, scratch):
    sp, op = _records_with_late_copies(sf_small)
    got = run_in_two_legs(
        spark, scratch, sp, op,
        lambda a, b, w: SJ.run_quarantine(spark, a, b, w, maxFilesPerTrigger=1),
    )
    S = spark.read.parquet(f"{sf_small}/stock_records.parquet")
    O = spark.read.parquet(f"{sf_small}/order_records.parquet")
    expected = topics.quarantine_malformed(S, O)
    assert spark_rows(got, expected.columns) == spark_rows(expected)


def test_compact_topics_stream(spark, sf_small, scratch):
    sp, op = _records_with_late_copies(sf_small)
    got = run_in_two_legs(
        spark, scratch, sp, op,
        lambda a, b, w: SJ.run_compact_topics(spark, a, b, w, maxFilesPerTrigger=1),
    )
    S = spark.read.parquet(f"{sf_small}/stock_records.parquet")
    O = spark.read.parquet(f"{sf_small}/order_records.parquet")
    expected = topics.by_product(topics.compact_topics(S, O))
    assert spark_rows(got, expected.columns) == spark_rows(expected)


@pytest.mark.parametrize("job", ["order_totals", "latest_stock"])
def test_table_streams_any_cut(spark, sf_small, scratch, job):
    name = "order_log" if job == "order_totals" else "stock_log"
    t = pq.read_table(f"{sf_small}/{name}.parquet")
    src, work = f"{scratch}/src", f"{scratch}/work"
    parts = shuffled(t, PARTS, seed=3)
    runner = SJ.run_order_totals if job == "order_totals" else SJ.run_latest_stock
    write_parts(None, src, parts[:2])
    runner(spark, src, work, maxFilesPerTrigger=1)
    write_parts(None, src, parts[2:], 2)
    got = runner(spark, src, work, maxFilesPerTrigger=1)
    expected = getattr(tables, job)(spark.read.parquet(f"{sf_small}/{name}.parquet"))
    assert spark_rows(got, expected.columns) == spark_rows(expected)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 100])
def test_keyed_fold_stream_equals_batch(spark, sf_small, scratch, chunk_rows):
    s, o = logs_arrow(sf_small)
    got = run_in_two_legs(
        spark, scratch, *cut_pair(s, o, "seq", PARTS),
        lambda a, b, w: SJ.run_keyed_fold(spark, a, b, w, chunk_rows, maxFilesPerTrigger=1),
    )
    S, O = spark.read.parquet(f"{sf_small}/stock_log.parquet"), spark.read.parquet(f"{sf_small}/order_log.parquet")
    expected = tables.fold_envelopes(S, O)
    assert spark_rows(got, expected.columns) == spark_rows(expected)


def test_a_hot_key_is_folded_in_ranges(spark, scratch):
    """No call of the step gets more rows than a range holds, though one key has the whole batch."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from tidemark.operators.fold import keyed_fold_stream

    write_parts(None, f"{scratch}/in", [pa.table({"key": ["hot"] * 5000, "seq": list(range(5000))[::-1]})])
    rows = spark.readStream.schema("key string, seq long").parquet(f"{scratch}/in")

    def step(state, run):
        in_order = run["seq"].is_monotonic_increasing and (state["last"] < run["seq"].iloc[0])
        return {"n": len(run), "largest": len(run), "last": int(run["seq"].iloc[-1]), "ok": bool(in_order)}

    def merge(a, b):
        ok = a["ok"] and b["ok"] and a["last"] < b["last"]
        return {"n": a["n"] + b["n"], "largest": max(a["largest"], b["largest"]), "last": b["last"], "ok": ok}

    state = T.StructType.fromDDL("n long, largest long, last long, ok boolean")
    zero = {"n": 0, "largest": 0, "last": -1, "ok": True}
    folded = keyed_fold_stream(rows, "key", "seq", step, state, zero=zero, merge=merge, range_width=500)
    got = SJ.run_updates(folded, f"{scratch}/work", "key", spark, mode="append")
    assert [tuple(r) for r in got.select("key", "n", "largest", "last", "ok").collect()] == [("hot", 5000, 500, 4999, True)]
    assert got.where(F.col("n").isNull()).count() == 0


def test_changelog_sink_skips_a_committed_batch(spark, scratch):
    from tidemark.streaming.sinks import ChangelogSink, read_changes

    sink = ChangelogSink(f"{scratch}/sink")
    batch = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "key string, quantity double")
    sink(batch, 0)
    sink(batch, 0)  # a replay of batch 0 after a failure
    sink(spark.createDataFrame([("A", 5.0)], "key string, quantity double"), 1)
    rows = sorted(tuple(r) for r in read_changes(spark, f"{scratch}/sink").collect())
    assert rows == [("A", 1.0, 0), ("A", 5.0, 1), ("B", 2.0, 0)]


def test_changelog_compaction_keeps_the_table(spark, scratch):
    from tidemark.streaming.sinks import DELETED_COLUMN, ChangelogSink, compact, read_changes, read_table

    schema = f"key string, quantity double, {DELETED_COLUMN} boolean"
    sink = ChangelogSink(f"{scratch}/sink", keys="key", compact_every=2)
    sink(spark.createDataFrame([("A", 1.0, False), ("B", 2.0, False)], schema), 0)
    sink(spark.createDataFrame([("B", None, True)], schema), 1)
    sink(spark.createDataFrame([("C", 3.0, False)], schema), 2)  # also writes a snapshot at batch 2
    sink(spark.createDataFrame([("A", 4.0, False)], schema), 3)
    rows = sorted(tuple(r) for r in read_table(spark, f"{scratch}/sink", "key").collect())
    assert rows == [("A", 4.0), ("C", 3.0)]
    assert {r["batch"] for r in read_changes(spark, f"{scratch}/sink").collect()} == {2, 3}
    assert compact(spark, f"{scratch}/sink", "key") == 3
    assert sorted(tuple(r) for r in read_table(spark, f"{scratch}/sink", "key").collect()) == rows


def test_state_lies_on_disk_unless_the_session_names_a_store(spark, scratch):
    """With Spark's default store all state would be on the heap."""
    from tidemark.streaming.sinks import STATE_STORE

    name = f"{STATE_STORE}.providerClass"
    own = spark.conf.get(name)
    spark.conf.unset(name)
    try:
        write_parts(None, f"{scratch}/in", [pa.table({"seq": [1, 2], "key": ["A", "A"]})])
        rows = spark.readStream.schema("seq long, key string").parquet(f"{scratch}/in").dropDuplicates(["key"])
        assert SJ.run_append(rows, f"{scratch}/work", spark).count() == 1
        assert spark.conf.get(name, None) is None
    finally:
        spark.conf.set(name, own)
    kept = [f for _, _, files in os.walk(f"{scratch}/work/checkpoint/rows/state") for f in files]
    assert any(f.endswith(".zip") for f in kept) and not any(f.endswith(".delta") for f in kept)


def test_only_hot_keys_are_folded_in_ranges(spark, scratch):
    """Made-up numbers: the other keys' records lie far apart, yet each key is folded at once."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from tidemark.operators.fold import keyed_fold_stream
    from tidemark.operators.keyed import plan_ranges

    keys = ["hot"] * 3000 + [f"k{i % 20}" for i in range(200)]
    write_parts(None, f"{scratch}/in", [pa.table({"key": keys, "seq": [i * 7919 % 3200 for i in range(3200)]})])
    ranges = plan_ranges(spark.read.parquet(f"{scratch}/in"), "key", F.col("seq"), chunk_rows=500)
    folded = keyed_fold_stream(
        spark.readStream.schema("key string, seq long").parquet(f"{scratch}/in"), "key", "seq",
        lambda state, rows: {"n": len(rows), "folds": 1}, T.StructType.fromDDL("n long, folds long"),
        merge=lambda a, b: {c: a[c] + b[c] for c in a}, ranges=ranges,
    )
    got = {r["key"]: (r["n"], r["folds"]) for r in SJ.run_updates(folded, f"{scratch}/work", "key", spark, mode="append").collect()}
    assert got.pop("hot") == (3000, 6) and len(got) == 20 and set(got.values()) == {(10, 1)}


def test_records_are_compared_with_their_copies_once(spark, sf_small, scratch):
    """The query behind the decoding holds the projections' state alone, no coordinates."""
    paths = [f"{sf_small}/{n}_records.parque[t]" for n in ("stock", "order")]
    SJ.run_atp_topics(spark, "cumulative", *paths, scratch)
    operators = {job: len(os.listdir(f"{scratch}/checkpoint/{job}/state")) for job in ("decoded", "projections")}
    assert operators == {"decoded": 2, "projections": 1}


def made_up_logs(spark, scratch):
    """300 products, each counted once and ordered once."""
    from tidemark import schemas as S

    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    keys = [f"k{i}" for i in range(300)]
    spark.createDataFrame([(i, k, (k, at, 5.0)) for i, k in enumerate(keys)], S.STOCK_LOG).write.parquet(f"{scratch}/stock")
    spark.createDataFrame([(1000 + i, k, (k, 1.0)) for i, k in enumerate(keys)], S.ORDER_LOG).write.parquet(f"{scratch}/order")
    return f"{scratch}/stock", f"{scratch}/order"
