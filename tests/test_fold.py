"""The caller-supplied fold: whole-key and split-range execution against direct computations."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.golden import logs
from tests.test_keyed import SCHEMA, make_rows
from tidemark.operators.fold import keyed_fold
from tidemark.plans import folds, tables

COUNT = T.StructType([T.StructField("n", T.LongType()), T.StructField("last_seq", T.LongType())])


def count_step(state, rows):
    state = dict(state or {"n": 0, "last_seq": None})
    state["n"] += len(rows)
    state["last_seq"] = int(rows["seq"].iloc[-1])
    return state


def count_merge(a, b):
    return {"n": a["n"] + b["n"], "last_seq": b["last_seq"]}


@pytest.mark.parametrize(
    "opts",
    [{}, {"merge": count_merge}, {"merge": count_merge, "chunk_rows": 5}],
    ids=["whole", "merge", "merge-split"],
)
def test_fold_counts_in_arrival_order(spark, opts):
    df = spark.createDataFrame(make_rows(300, seed=5), SCHEMA)
    got = {r["key"]: (r["n"], r["last_seq"]) for r in keyed_fold(df, "key", "seq", count_step, COUNT, **opts).collect()}
    exp = {
        r["key"]: (r["n"], r["last_seq"])
        for r in df.groupBy("key").agg(F.count("*").alias("n"), F.max("seq").alias("last_seq")).collect()
    }
    assert got == exp


def test_reduce_style_fold_without_zero(spark):
    df = spark.createDataFrame(make_rows(200, seed=8), SCHEMA)
    got = {r["key"]: r["n"] for r in keyed_fold(df, "key", "seq", count_step, COUNT).collect()}
    assert sum(got.values()) == 200


def test_envelope_fold_split_equals_aggregate(spark):
    s, o = logs(spark)
    a = sorted(map(tuple, folds.envelope_fold(s, o, chunk_rows=2).collect()))
    b = sorted(map(tuple, tables.fold_envelopes(s, o).collect()))
    assert a == b
