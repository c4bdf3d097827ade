"""Every job with reference SQL, compared row for row with DuckDB over the same tables."""

import pytest

from tests.helpers import duck, spark_rows, sql_rows
from tidemark.plans import atp, jobs, joins, reports, tables, topics
from tidemark.streaming import jobs as streams

BATCH = {
    "atp_cumulative": (jobs.atp_cumulative, atp.ATP_CUMULATIVE_SQL),
    "atp_cumulative_changes": (jobs.atp_cumulative_changes, atp.ATP_CUMULATIVE_CHANGES_SQL),
    "atp_cumulative_as_of": (jobs.atp_cumulative_as_of, atp.ATP_CUMULATIVE_AS_OF_MID_SQL),
    "atp_merged": (jobs.atp_merged, atp.ATP_MERGED_SQL),
    "atp_merged_changes": (jobs.atp_merged_changes, atp.ATP_MERGED_CHANGES_SQL),
    "atp_merged_as_of": (jobs.atp_merged_as_of, atp.ATP_MERGED_AS_OF_MID_SQL),
    "atp_symmetric": (jobs.atp_symmetric, atp.ATP_SYMMETRIC_SQL),
    "atp_symmetric_changes": (jobs.atp_symmetric_changes, atp.ATP_SYMMETRIC_CHANGES_SQL),
    "atp_symmetric_as_of": (jobs.atp_symmetric_as_of, atp.ATP_SYMMETRIC_AS_OF_MID_SQL),
    "tag_stock": (jobs.tag_stock, tables.TAG_STOCK_SQL),
    "tag_order": (jobs.tag_order, tables.TAG_ORDER_SQL),
    "merge_streams": (jobs.merge_streams, tables.MERGE_STREAMS_SQL),
    "order_totals": (jobs.order_totals, tables.ORDER_TOTALS_SQL),
    "order_totals_changes": (jobs.order_totals_changes, tables.ORDER_TOTALS_CHANGES_SQL),
    "latest_stock": (jobs.latest_stock, tables.LATEST_STOCK_SQL),
    "latest_stock_changes": (jobs.latest_stock_changes, tables.LATEST_STOCK_CHANGES_SQL),
    "latest_by_key_stock": (jobs.latest_by_key_stock, tables.LATEST_BY_KEY_STOCK_SQL),
    "latest_by_key_orders": (jobs.latest_by_key_orders, tables.LATEST_BY_KEY_ORDERS_SQL),
    "fold_envelopes": (jobs.fold_envelopes, tables.FOLD_ENVELOPES_SQL),
    "fold_envelopes_changes": (jobs.fold_envelopes_changes, tables.FOLD_ENVELOPES_CHANGES_SQL),
    "table_left_join": (jobs.table_left_join, tables.TABLE_LEFT_JOIN_SQL),
    "symmetric_join": (jobs.symmetric_join, atp.SYMMETRIC_JOIN_SQL),
    "symmetric_join_inner": (jobs.symmetric_join_inner, joins.SYMMETRIC_JOIN_INNER_SQL),
    "symmetric_join_left": (jobs.symmetric_join_left, joins.SYMMETRIC_JOIN_LEFT_SQL),
    "symmetric_join_right": (jobs.symmetric_join_right, joins.SYMMETRIC_JOIN_RIGHT_SQL),
    "symmetric_join_outer": (jobs.symmetric_join_outer, joins.SYMMETRIC_JOIN_OUTER_SQL),
    "lookup_latest_order": (jobs.lookup_latest_order, joins.LOOKUP_LATEST_ORDER_SQL),
    "lookup_latest_stock": (jobs.lookup_latest_stock, joins.LOOKUP_LATEST_STOCK_SQL),
    "merge_half_joins": (jobs.merge_half_joins, joins.MERGE_HALF_JOINS_SQL),
    "custom_joiner": (jobs.custom_joiner, joins.CUSTOM_JOINER_SHORTFALL_SQL),
    "keyed_fold": (jobs.keyed_fold, tables.FOLD_ENVELOPES_SQL),
    "key_product_mismatch": (jobs.key_product_mismatch, reports.KEY_PRODUCT_MISMATCH_SQL),
    "unmatched_products": (jobs.unmatched_products, reports.UNMATCHED_PRODUCTS_SQL),
    "late_stock_counts": (jobs.late_stock_counts, reports.LATE_STOCK_COUNTS_SQL),
    "oversold_products": (jobs.oversold_products, reports.OVERSOLD_PRODUCTS_SQL),
    "atp_variant_comparison": (jobs.atp_variant_comparison, reports.ATP_VARIANT_COMPARISON_SQL),
    "atp_low_water_mark": (jobs.atp_low_water_mark, reports.ATP_LOW_WATER_MARK_SQL),
    "atp_symmetric_distinct_changes": (jobs.atp_symmetric_distinct_changes, reports.ATP_SYMMETRIC_DISTINCT_CHANGES_SQL),
    "stockout_episodes": (jobs.stockout_episodes, reports.STOCKOUT_EPISODES_SQL),
    "import_envelopes": (jobs.import_envelopes, tables.FOLD_ENVELOPES_SQL),
    "scan_stock": (jobs.scan_stock, topics.SCAN_STOCK_SQL),
    "scan_orders": (jobs.scan_orders, topics.SCAN_ORDERS_SQL),
    "quarantine_malformed": (jobs.quarantine_malformed, topics.QUARANTINE_MALFORMED_SQL),
    "dedupe_landed_records": (jobs.dedupe_landed_records, topics.DEDUPE_LANDED_RECORDS_SQL),
    "compact_topics": (jobs.compact_topics, topics.COMPACT_TOPICS_SQL),
    "copartition_violations": (jobs.copartition_violations, topics.COPARTITION_VIOLATIONS_SQL),
    "producer_retries": (jobs.producer_retries, topics.PRODUCER_RETRIES_SQL),
    "atp_cumulative_topics": (jobs.atp_cumulative_topics, topics.ATP_CUMULATIVE_TOPICS_SQL),
    "atp_merged_topics": (jobs.atp_merged_topics, topics.ATP_MERGED_TOPICS_SQL),
    "atp_symmetric_topics": (jobs.atp_symmetric_topics, topics.ATP_SYMMETRIC_TOPICS_SQL),
    "atp_symmetric_topics_snapshot": (jobs.atp_symmetric_topics_snapshot, topics.ATP_SYMMETRIC_TOPICS_SNAPSHOT_SQL),
    "atp_cumulative_topics_changes": (jobs.atp_cumulative_topics_changes, topics.ATP_CUMULATIVE_TOPICS_CHANGES_SQL),
    "atp_merged_topics_changes": (jobs.atp_merged_topics_changes, topics.ATP_MERGED_TOPICS_CHANGES_SQL),
}

STREAMS = {
    "atp_cumulative_stream": (streams.atp_cumulative_stream, atp.ATP_CUMULATIVE_SQL),
    "atp_merged_stream": (streams.atp_merged_stream, atp.ATP_MERGED_SQL),
    "atp_symmetric_stream": (streams.atp_symmetric_stream, atp.ATP_SYMMETRIC_CHANGES_SQL),
    "stream_order_totals": (streams.stream_order_totals, tables.ORDER_TOTALS_SQL),
    "stream_latest_stock": (streams.stream_latest_stock, tables.LATEST_STOCK_SQL),
    "stream_latest_by_key": (streams.stream_latest_by_key, tables.LATEST_BY_KEY_STOCK_SQL),
    "stream_table_left_join": (streams.stream_table_left_join, tables.TABLE_LEFT_JOIN_SQL),
    "stream_symmetric_join": (streams.stream_symmetric_join, atp.SYMMETRIC_JOIN_SQL),
    "stream_quarantine_malformed": (streams.stream_quarantine_malformed, topics.QUARANTINE_MALFORMED_SQL),
    "keyed_fold_stream": (streams.keyed_fold_stream, tables.FOLD_ENVELOPES_SQL),
    "stream_compact_topics": (streams.stream_compact_topics, topics.COMPACT_TOPICS_SQL),
    "atp_cumulative_topics_stream": (streams.atp_cumulative_topics_stream, topics.ATP_CUMULATIVE_TOPICS_SQL),
    "atp_merged_topics_stream": (streams.atp_merged_topics_stream, topics.ATP_MERGED_TOPICS_SQL),
    "atp_symmetric_topics_stream": (streams.atp_symmetric_topics_stream, topics.ATP_SYMMETRIC_TOPICS_SQL),
}


def check(spark, folder, fn, sql):
    df = fn(spark, folder)
    got = spark_rows(df)
    exp = sql_rows(duck(folder), sql, df.columns)
    assert len(got) == len(exp)
    assert got == exp


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_small(spark, sf_small, name):
    check(spark, sf_small, *BATCH[name])


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_odd(spark, odd_dir, name):
    check(spark, odd_dir, *BATCH[name])


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_small(spark, sf_small, name):
    check(spark, sf_small, *STREAMS[name])
