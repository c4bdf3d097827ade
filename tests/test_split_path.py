"""Every changelog through the hot-key split path on the real tables, against the reference SQL."""

import pytest

from tests.helpers import duck, spark_rows, sql_rows
from tidemark.plans import atp, joins, reports, tables, topics

SPLIT = {"chunk_rows": 40}

LOG_CHANGES = {
    "atp_cumulative_changes": (atp.atp_cumulative_changes, atp.ATP_CUMULATIVE_CHANGES_SQL),
    "atp_merged_changes": (atp.atp_merged_changes, atp.ATP_MERGED_CHANGES_SQL),
    "atp_symmetric_changes": (atp.atp_symmetric_changes, atp.ATP_SYMMETRIC_CHANGES_SQL),
    "symmetric_join": (joins.symmetric_join, atp.SYMMETRIC_JOIN_SQL),
    "lookup_latest_order": (joins.lookup_latest_order, joins.LOOKUP_LATEST_ORDER_SQL),
    "lookup_latest_stock": (joins.lookup_latest_stock, joins.LOOKUP_LATEST_STOCK_SQL),
    "fold_envelopes_changes": (tables.fold_envelopes_changes, tables.FOLD_ENVELOPES_CHANGES_SQL),
    "stockout_episodes": (reports.stockout_episodes, reports.STOCKOUT_EPISODES_SQL),
}


@pytest.fixture(scope="module")
def logs(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/stock_log.parquet"), spark.read.parquet(f"{sf_small}/order_log.parquet")


@pytest.mark.parametrize("name", sorted(LOG_CHANGES))
def test_log_changes_split(logs, sf_small, name):
    fn, sql = LOG_CHANGES[name]
    df = fn(*logs, **SPLIT)
    assert spark_rows(df) == sql_rows(duck(sf_small), sql, df.columns)


def test_single_log_changes_split(logs, sf_small):
    s, o = logs
    for df, sql in [
        (tables.order_totals_changes(o, **SPLIT), tables.ORDER_TOTALS_CHANGES_SQL),
        (tables.latest_stock_changes(s, **SPLIT), tables.LATEST_STOCK_CHANGES_SQL),
        (reports.late_stock_counts(s, **SPLIT), reports.LATE_STOCK_COUNTS_SQL),
    ]:
        assert spark_rows(df) == sql_rows(duck(sf_small), sql, df.columns)


def test_topic_changes_split_on_timestamps(spark, sf_small):
    s = spark.read.parquet(f"{sf_small}/stock_records.parquet")
    o = spark.read.parquet(f"{sf_small}/order_records.parquet")
    df = topics.atp_symmetric_topics(s, o, **SPLIT)
    assert spark_rows(df) == sql_rows(duck(sf_small), topics.ATP_SYMMETRIC_TOPICS_SQL, df.columns)


def test_producer_retries_split(spark, sf_small):
    s = spark.read.parquet(f"{sf_small}/stock_records.parquet")
    o = spark.read.parquet(f"{sf_small}/order_records.parquet")
    df = topics.producer_retries(s, o, **SPLIT)
    assert spark_rows(df) == sql_rows(duck(sf_small), topics.PRODUCER_RETRIES_SQL, df.columns)
