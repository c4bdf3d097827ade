"""Batch jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds ``stock_log``, ``order_log``, ``stock_records`` and
``order_records`` as Parquet. These are thin bindings of the DataFrame
functions in ``plans.atp``, ``plans.tables``, ``plans.joins``,
``plans.topics`` and ``plans.reports`` to those tables. Jobs that publish
records (the topic replays, the sinks) write under a fresh folder in the
session's shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import alike, atp, folds, joins, repair, reports, tables, topics
from tidemark.schemas import COORDINATES
from tidemark.session import new_run_dir
from tidemark.sources.catalog import ORDER_LOG, ORDER_RECORDS, STOCK_LOG, STOCK_RECORDS, read_table
from tidemark.sources.topics import (
    ORDER,
    STOCK,
    decode_topic,
    decode_topics,
    quarantine_decoded,
    read_records,
    scan_decoded,
    write_records,
)


def _logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, STOCK_LOG), read_table(spark, folder, ORDER_LOG)


def _records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, STOCK_RECORDS), read_table(spark, folder, ORDER_RECORDS)


def mid_seq(spark: SparkSession, folder: str) -> int:
    """Midpoint of the arrival sequence over both logs, the default point of the as-of reports."""
    s, o = _logs(spark, folder)
    row = s.select("seq").unionByName(o.select("seq")).agg(F.min("seq"), F.max("seq")).first()
    lo, hi = row[0], row[1]
    return 0 if lo is None else (lo + hi) // 2


# -- decoded logs: the three rules --------------------------------------------------


def atp_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return atp.atp_cumulative(*_logs(spark, folder))


def atp_cumulative_changes(spark: SparkSession, folder: str) -> DataFrame:
    return atp.atp_cumulative_changes(*_logs(spark, folder))


def atp_cumulative_as_of(spark: SparkSession, folder: str, as_of_seq: int | None = None) -> DataFrame:
    seq = mid_seq(spark, folder) if as_of_seq is None else as_of_seq
    return atp.atp_cumulative(*_logs(spark, folder), as_of_seq=seq)


def atp_merged(spark: SparkSession, folder: str) -> DataFrame:
    return atp.atp_merged(*_logs(spark, folder))


def atp_merged_as_of(spark: SparkSession, folder: str, as_of_seq: int | None = None) -> DataFrame:
    seq = mid_seq(spark, folder) if as_of_seq is None else as_of_seq
    return atp.atp_merged(*_logs(spark, folder), as_of_seq=seq)


def atp_merged_changes(spark: SparkSession, folder: str) -> DataFrame:
    return atp.atp_merged_changes(*_logs(spark, folder))


def atp_symmetric(spark: SparkSession, folder: str) -> DataFrame:
    return atp.atp_symmetric(*_logs(spark, folder))


def atp_symmetric_changes(spark: SparkSession, folder: str) -> DataFrame:
    return atp.atp_symmetric_changes(*_logs(spark, folder))


def atp_symmetric_as_of(spark: SparkSession, folder: str, as_of_seq: int | None = None) -> DataFrame:
    seq = mid_seq(spark, folder) if as_of_seq is None else as_of_seq
    return atp.atp_symmetric(*_logs(spark, folder), as_of_seq=seq)


# -- decoded logs: tables and their changelogs ----------------------------------------


def tag_stock(spark: SparkSession, folder: str) -> DataFrame:
    return tables.tag_stock(read_table(spark, folder, STOCK_LOG))


def tag_order(spark: SparkSession, folder: str) -> DataFrame:
    return tables.tag_order(read_table(spark, folder, ORDER_LOG))


def merge_streams(spark: SparkSession, folder: str) -> DataFrame:
    return tables.merged_envelopes(*_logs(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_totals(read_table(spark, folder, ORDER_LOG))


def order_totals_changes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_totals_changes(read_table(spark, folder, ORDER_LOG))


def latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    return tables.latest_stock(read_table(spark, folder, STOCK_LOG))


def latest_stock_changes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.latest_stock_changes(read_table(spark, folder, STOCK_LOG))


def latest_by_key_stock(spark: SparkSession, folder: str) -> DataFrame:
    return tables.latest_by_key(read_table(spark, folder, STOCK_LOG))


def latest_by_key_orders(spark: SparkSession, folder: str) -> DataFrame:
    return tables.latest_by_key(read_table(spark, folder, ORDER_LOG))


def fold_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.fold_envelopes(*_logs(spark, folder))


def fold_envelopes_changes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.fold_envelopes_changes(*_logs(spark, folder))


def table_left_join(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table_left_join(*_logs(spark, folder))


# -- decoded logs: joins ----------------------------------------------------------------


def symmetric_join(spark: SparkSession, folder: str) -> DataFrame:
    return joins.symmetric_join(*_logs(spark, folder), "all")


def symmetric_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    return joins.symmetric_join(*_logs(spark, folder), "inner")


def symmetric_join_left(spark: SparkSession, folder: str) -> DataFrame:
    return joins.symmetric_join(*_logs(spark, folder), "left")


def symmetric_join_right(spark: SparkSession, folder: str) -> DataFrame:
    return joins.symmetric_join(*_logs(spark, folder), "right")


def symmetric_join_outer(spark: SparkSession, folder: str) -> DataFrame:
    return joins.symmetric_join(*_logs(spark, folder), "outer")


def lookup_latest_order(spark: SparkSession, folder: str) -> DataFrame:
    return joins.lookup_latest_order(*_logs(spark, folder))


def lookup_latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    return joins.lookup_latest_stock(*_logs(spark, folder))


def merge_half_joins(spark: SparkSession, folder: str) -> DataFrame:
    return joins.merge_half_joins(*_logs(spark, folder))


def custom_joiner(spark: SparkSession, folder: str) -> DataFrame:
    return joins.custom_joiner(*_logs(spark, folder))


# -- decoded logs: reports -------------------------------------------------------------


def key_product_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_product_mismatch(*_logs(spark, folder))


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_products(*_logs(spark, folder))


def late_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_stock_counts(read_table(spark, folder, STOCK_LOG))


def oversold_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.oversold_products(*_logs(spark, folder))


def atp_variant_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.atp_variant_comparison(*_logs(spark, folder))


def atp_low_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return reports.atp_low_water_mark(*_logs(spark, folder))


def atp_symmetric_distinct_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.atp_symmetric_distinct_changes(*_logs(spark, folder))


def stockout_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stockout_episodes(*_logs(spark, folder))


# -- codecs and sinks ------------------------------------------------------------------


def encode_stock_log(spark: SparkSession, folder: str) -> DataFrame:
    return topics.encode_stock_log(read_table(spark, folder, STOCK_LOG))


def encode_order_log(spark: SparkSession, folder: str) -> DataFrame:
    return topics.encode_order_log(read_table(spark, folder, ORDER_LOG))


def export_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return topics.export_envelopes(*_logs(spark, folder))


def import_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return topics.import_envelopes(topics.export_envelopes(*_logs(spark, folder)))


def sink_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Write the symmetric projections as projection-stream records and return them."""
    out = f"{new_run_dir(spark, 'sink_projections')}/projection-stream"
    rows = topics.projection_records(atp.atp_symmetric_changes(*_logs(spark, folder)), "seq")
    write_records(rows, out, mode="errorifexists")
    return spark.read.parquet(out).select("seq", "topic", "key", "value")


# -- topic records ---------------------------------------------------------------------


def scan_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stock records; malformed ones are written to the run's ``quarantine``."""
    return _scanned(spark, read_table(spark, folder, STOCK_RECORDS), STOCK, "scan_stock")


def scan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order records; malformed ones are written to the run's ``quarantine``."""
    return _scanned(spark, read_table(spark, folder, ORDER_RECORDS), ORDER, "scan_orders").drop("checked_at")


def _scanned(spark: SparkSession, records: DataFrame, kind: str, name: str) -> DataFrame:
    """One decode of a topic, written once; the typed rows and the quarantine both come from it."""
    run = new_run_dir(spark, name)
    decode_topic(records, kind).write.parquet(f"{run}/decoded")
    decoded = spark.read.parquet(f"{run}/decoded")
    write_records(quarantine_decoded(decoded), f"{run}/quarantine")
    return scan_decoded(decoded)


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table and return it."""
    out = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    write_records(topics.quarantine_malformed(*_records(spark, folder)), out, mode="errorifexists")
    return spark.read.parquet(out)


def dedupe_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated records and return them."""
    out = f"{new_run_dir(spark, 'dedupe')}/records"
    write_records(topics.dedupe_landed_records(*_records(spark, folder)), out, mode="errorifexists")
    return spark.read.parquet(out)


def compact_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compacted records with Kafka's columns, read them back as a topic and return them by product."""
    out = f"{new_run_dir(spark, 'compact')}/records"
    write_records(topics.compact_topics(*_records(spark, folder)), out, mode="errorifexists")
    return topics.by_product(read_records(spark, out))


def copartition_violations(spark: SparkSession, folder: str) -> DataFrame:
    return topics.copartition_violations(*_records(spark, folder))


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    return topics.producer_retries(*_records(spark, folder))


def atp_cumulative_topics(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "atp_cumulative_topics")
    return topics.replay_topics(spark, *_records(spark, folder), "cumulative", out)


def atp_merged_topics(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "atp_merged_topics")
    return topics.replay_topics(spark, *_records(spark, folder), "merged", out)


def atp_symmetric_topics(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "atp_symmetric_topics")
    return topics.replay_topics(spark, *_records(spark, folder), "symmetric", out)


def _staged(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both topics and their decoded, deduplicated rows written once to a fresh run folder."""
    s, o = _records(spark, folder)
    path = f"{new_run_dir(spark, name)}/decoded"
    decode_topics(s, o).write.mode("errorifexists").parquet(path)
    return s, o, spark.read.parquet(path)


def atp_cumulative_topics_changes(spark: SparkSession, folder: str) -> DataFrame:
    return topics.atp_cumulative_topics_changes(*_staged(spark, folder, "atp_cumulative_topics_changes"))


def atp_merged_topics_changes(spark: SparkSession, folder: str) -> DataFrame:
    return topics.atp_merged_topics_changes(*_staged(spark, folder, "atp_merged_topics_changes"))


def atp_symmetric_topics_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return topics.atp_symmetric_topics_snapshot(*_records(spark, folder))


def atp_symmetric_topics_as_of(spark: SparkSession, folder: str, as_of: str = "2026-05-18 00:00:00 UTC") -> DataFrame:
    return topics.atp_symmetric_topics_as_of(*_records(spark, folder), F.lit(as_of).cast("timestamp"))


def atp_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    return topics.atp_daily_history(*_records(spark, folder))


def retract_stale_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Write a projection-stream tombstone for each projection that no longer holds and return what it retracts."""
    run = new_run_dir(spark, "retract_stale_projections")
    s, o, decoded = _staged(spark, folder, "retract_stale_projections")
    topics.stale_projections(s, o, decoded).write.parquet(f"{run}/stale")
    stale = spark.read.parquet(f"{run}/stale")
    write_records(topics.retraction_records(stale), f"{run}/projection-stream")
    return stale


def count_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stock count with the one before and the orders in between; malformed records are quarantined."""
    s, o, decoded = _staged(spark, folder, "count_discrepancies")
    write_records(quarantine_decoded(decoded), f"{new_run_dir(spark, 'count_discrepancies')}/quarantine")
    return topics.count_discrepancies(s, o, decoded)


def repartition_topics(spark: SparkSession, folder: str, partitions: int = 12) -> DataFrame:
    """Write both topics anew over ``partitions`` partitions and return the records."""
    out = f"{new_run_dir(spark, 'repartition_topics')}/records"
    write_records(topics.repartition_topics(*_records(spark, folder), partitions), out)
    return spark.read.parquet(out)


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repairable records anew, leave the others in quarantine, and return the projections that this corrects."""
    s, o, decoded = _staged(spark, folder, "replay_quarantine")
    run = new_run_dir(spark, "replay_quarantine")
    for records, kind in ((s, STOCK), (o, ORDER)):
        write_records(repair.repaired_records(records, kind), f"{run}/repaired/{kind}")
    repaired = [read_records(spark, f"{run}/repaired/{kind}") for kind in (STOCK, ORDER)]
    done = repaired[0].unionByName(repaired[1]).select(*COORDINATES)
    write_records(quarantine_decoded(decoded).join(done, COORDINATES, "anti"), f"{run}/quarantine")
    return repair.corrected_projections(decoded, decode_topics(*repaired))


def look_alike_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes that differ only in case, outer white space or Unicode form; malformed records are quarantined."""
    s, o, decoded = _staged(spark, folder, "look_alike_products")
    write_records(quarantine_decoded(decoded), f"{new_run_dir(spark, 'look_alike_products')}/quarantine")
    return alike.look_alike_products(s, o, decoded)


def keyed_fold(spark: SparkSession, folder: str) -> DataFrame:
    """The envelope fold through the caller-supplied fold machinery."""
    return folds.envelope_fold(*_logs(spark, folder))
