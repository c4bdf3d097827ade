"""The running scan against a brute-force replay, with hot keys split into ranges."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.keyed import MAX, SUM, Measure, plan_ranges, running, summarize, total, total_of


def make_rows(n=400, seed=7):
    """Made-up log: one key holds a third of the rows, others are sparse, some values are null."""
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 10 * n), n)
    rows = []
    for i, seq in enumerate(seqs):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}"
        val = None if rnd.random() < 0.1 else float(rnd.randint(-5, 20))
        rows.append((key, seq, val))
    return rows


SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("v", T.DoubleType())]
)


def brute(rows, inclusive):
    out = {}
    by_key = {}
    for key, seq, v in sorted(rows, key=lambda r: (r[0], r[1])):
        prev = by_key.get(key, [])
        seen = prev + [(seq, v)] if inclusive else prev
        vals = [x for _, x in seen if x is not None]
        total = sum(vals) if vals else None
        best = max(((x, s) for s, x in seen if x is not None), default=None)
        out[seq] = (total, best)
        by_key[key] = prev + [(seq, v)]
    return out


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("opts", [{}, {"chunk_rows": 10}, {"chunk_rows": 1}])
def test_running_matches_replay(spark, inclusive, opts):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    measures = [
        Measure("total", SUM, F.col("v")),
        Measure("best", MAX, F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("x"), F.col("seq").alias("s")))),
    ]
    got = {
        r["seq"]: (r["total"], None if r["best"] is None else (r["best"]["x"], r["best"]["s"]))
        for r in running(df, "key", "seq", measures, inclusive=inclusive, **opts).collect()
    }
    assert len(got) == len(rows)
    assert got == brute(rows, inclusive)


def test_summarize_equals_last_running_row(spark):
    rows = make_rows(200, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    m = [Measure("total", SUM, F.col("v"))]
    snap = {r["key"]: r["total"] for r in summarize(df, "key", m).collect()}
    run = running(df, "key", "seq", m, chunk_rows=5)
    last = {
        r["key"]: r["total"]
        for r in run.groupBy("key").agg(F.max_by("total", "seq").alias("total")).collect()
    }
    assert snap == last


def range_sizes(df, position, chunk_rows):
    """(key, range): rows, for the keys that are cut."""
    found = plan_ranges(df, "key", position, chunk_rows=chunk_rows).assign(df).where("__bucket > 0")
    return {(r["key"], r["__bucket"]): r["count"] for r in found.groupBy("key", "__bucket").count().collect()}


def test_ranges_hold_a_bounded_number_of_rows(spark):
    """A burst of one key, as in a flash sale, is cut evenly however far away its other records lie."""
    burst = spark.range(100_000, 109_900).selectExpr("'hot' AS key", "id AS seq")
    far = spark.range(100).selectExpr("'hot' AS key", "id * 1000000007 + 200000 AS seq")
    rest = spark.range(0, 500).selectExpr("concat('k', id % 50) AS key", "id AS seq")
    sizes = range_sizes(burst.unionByName(far).unionByName(rest), F.col("seq"), 1000)
    assert {k for k, _ in sizes} == {"hot"} and sum(sizes.values()) == 10_000
    assert len(sizes) == 10 and max(sizes.values()) <= 1100


def test_the_number_of_ranges_follows_the_rows_and_not_the_gaps(spark):
    for gap in (1, 1_000_000_007):
        df = spark.range(5000).selectExpr("'hot' AS key", f"id * {gap} AS seq")
        sizes = range_sizes(df, F.col("seq"), 1000)
        assert len(sizes) == 5 and max(sizes.values()) <= 1100


def test_rows_at_one_position_are_never_parted(spark):
    df = spark.range(50).selectExpr("'hot' AS key", "id AS seq", "7 AS at", "1.0D AS v")
    assert len(range_sizes(df, F.col("at"), 10)) <= 2
    got = running(df, "key", "seq", [Measure("n", SUM, F.col("v"))], bucket_by=F.col("at"), chunk_rows=10)
    assert sorted(r["n"] for r in got.collect()) == [float(i + 1) for i in range(50)]


@pytest.mark.parametrize("chunk_rows", [5, 1000])
def test_initial_state_comes_before_the_first_row(spark, chunk_rows):
    rows = make_rows(300, seed=5)
    cut = sorted(r[1] for r in rows)[150]
    df = spark.createDataFrame(rows, SCHEMA)
    best = F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("x"), F.col("seq").alias("s")))
    measures = [Measure("total", SUM, F.col("v")), Measure("best", MAX, best)]
    early = summarize(df.where(F.col("seq") <= cut), "key", measures)
    late = running(df.where(F.col("seq") > cut), "key", "seq", measures, initial=early, chunk_rows=chunk_rows)
    got = {r["seq"]: (r["total"], r["best"] and tuple(r["best"])) for r in late.collect()}
    assert got == {seq: state for seq, state in brute(rows, True).items() if seq > cut}


def test_totals_have_the_same_bits_for_any_partitioning(spark):
    rnd = random.Random(1)
    values = [rnd.gauss(0, 1) * 10 ** rnd.randint(-6, 9) for _ in range(3000)]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], SCHEMA)
    seen = set()
    for n in (1, 3, 7):
        for order in ("seq", "v"):
            parts = df.repartitionByRange(n, order)
            seen.add(summarize(parts, "key", total("t", F.col("v"))).select(total_of("t")).first()[0])
            last = running(parts, "key", "seq", total("t", F.col("v")), chunk_rows=200 * n).orderBy(F.desc("seq"))
            seen.add(last.select(total_of("t")).first()[0])
    assert len(seen) == 1
    assert seen.pop() == pytest.approx(math.fsum(values), rel=1e-15)


def test_totals_keep_very_large_values_and_missing_ones(spark):
    df = spark.createDataFrame([("a", 1, 1e300), ("a", 2, 0.5), ("b", 3, None), ("c", 4, -2.5), ("c", 5, None)], SCHEMA)
    got = {r["key"]: r["t"] for r in summarize(df, "key", total("t", F.col("v"))).select("key", total_of("t").alias("t")).collect()}
    assert got == {"a": 1e300, "b": None, "c": -2.5}


def test_null_keys_are_one_group_across_ranges(spark):
    df = spark.range(50).selectExpr("CAST(NULL AS string) AS key", "id AS seq", "1.0D AS v")
    got = running(df, "key", "seq", [Measure("total", SUM, F.col("v"))], chunk_rows=7)
    assert [r["total"] for r in got.orderBy("seq").collect()] == [float(i + 1) for i in range(50)]
