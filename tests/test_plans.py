"""Plan shape: one shuffle of the rows, no Python in batch rules, pruning and pushdown at the scan."""

import re

import pytest

from tests.helpers import spark_rows
from tidemark.plans import atp, joins, tables, topics
from tidemark.sources.logs import merge_logs, save_merged_log

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def logs(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/stock_log.parquet"), spark.read.parquet(f"{sf_small}/order_log.parquet")


@pytest.mark.parametrize("fn", [atp.atp_cumulative, atp.atp_merged, atp.atp_symmetric, tables.table_left_join])
def test_snapshots_shuffle_once(logs, fn):
    p = plan(fn(*logs))
    assert len(re.findall(r"Exchange hashpartitioning\(key#\d+", p)) == 1
    assert not any(n in p for n in PYTHON_NODES)


def test_changes_shuffle_rows_once_and_read_each_log_once(logs):
    p = plan(joins.symmetric_join(*logs))
    assert len(re.findall(r"Exchange ", p)) == 1 and "Exchange hashpartitioning(key#" in p
    assert len(re.findall(r"ReadSchema: ", p)) == 2


def test_hot_keys_are_cut_and_their_states_combined_before_the_shuffle(logs):
    p = plan(joins.symmetric_join(*logs, chunk_rows=50))
    # One exchange of the rows into the window, one of the map-side combined states of ranges.
    assert len(re.findall(r"Exchange hashpartitioning\(key#\d+, __bucket#\d+", p)) == 2
    assert "partial_max" in p and "Exchange SinglePartition" not in p


@pytest.mark.parametrize("chunk_rows", [1_000_000, 50])
def test_a_log_saved_by_key_is_joined_in_place(spark, logs, chunk_rows):
    table = f"merged_log_{chunk_rows}"
    save_merged_log(merge_logs(*logs), table, 4)
    joined = joins.symmetric_join_log(spark.table(table), chunk_rows=chunk_rows)
    expected = joins.symmetric_join(*logs)
    if chunk_rows > 50:
        assert "Exchange" not in plan(joined)
    assert spark_rows(joined) == spark_rows(expected)


def test_column_pruning_reaches_scan(logs):
    p = plan(atp.atp_cumulative(*logs))
    assert "ReadSchema: struct<seq:bigint,key:string,value:struct<quantity:double>>" in p or (
        "value:struct<quantity:double>" in p
    )


def test_as_of_filter_is_pushed(logs):
    p = plan(atp.atp_cumulative(*logs, as_of_seq=123456789))
    assert "LessThanOrEqual(seq,123456789)" in p


def test_partition_sets_need_no_dedupe_shuffle(spark, sf_small):
    s = spark.read.parquet(f"{sf_small}/stock_records.parquet")
    o = spark.read.parquet(f"{sf_small}/order_records.parquet")
    p = plan(topics.copartition_violations(s, o))
    assert "offset" not in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)[0]


def test_topic_decode_shuffles_and_parses_once_per_topic(spark, sf_small):
    from tidemark.sources.topics import decode_topics, scan

    s = spark.read.parquet(f"{sf_small}/stock_records.parquet")
    o = spark.read.parquet(f"{sf_small}/order_records.parquet")
    p = plan(decode_topics(s, o))
    assert len(re.findall(r"Exchange hashpartitioning\(topic#\d+, partition#\d+, offset#\d+L", p)) == 2
    assert not any(n in p for n in PYTHON_NODES)
    # Key and value each appear in one from_json, which no filter repeats.
    assert len(re.findall(r"from_json", plan(scan(o, "order")))) == 2
