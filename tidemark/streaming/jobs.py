"""Restartable Structured Streaming forms of the jobs.

The aggregate rules are associative measures (``plans.rules``), so their
batch functions run unchanged on streaming DataFrames: ``groupBy().agg()``
becomes a stateful streaming aggregation whose ``update`` output holds each
micro-batch's changed keys. Those go to a ``ChangelogSink``; reading the sink
back (``sinks.read_table``) gives the latest row per key, with deletes
applied. The per-record symmetric join keeps each key's current values in the
state store (``streaming.running``) and commits its results once per
micro-batch.

Landed topic records are deduplicated by coordinate in the stream
(``dropDuplicates`` without expiry), so a copy in a later micro-batch or
after a restart has no effect.

Two layers:

* ``*_updates`` / ``*_rows`` functions turn streaming DataFrames into
  streaming DataFrames; wire them to any source and sink.
* ``run_*`` functions read Parquet folders as streams, run the query with
  ``availableNow`` under a checkpoint and return the sink's content. Call
  them again with the same ``work_dir`` to resume from the checkpoint.
  The ``(spark, folder)`` functions at the end bind them to a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.projection import available
from tidemark.operators.joins import latest
from tidemark.operators.keyed import DEFAULT_CHUNK_ROWS, plan_ranges, summarize
from tidemark.plans import atp, folds, tables
from tidemark.plans import topics as TP
from tidemark.plans.atp import project_state
from tidemark.session import new_run_dir
from tidemark.sources import topics as T
from tidemark.sources.catalog import ORDER_LOG, ORDER_RECORDS, STOCK_LOG, STOCK_RECORDS, table_glob
from tidemark.sources.logs import merge_logs
from tidemark.streaming.running import run_latest_join
from tidemark.streaming.sinks import (
    DELETED_COLUMN,
    ChangelogSink,
    latest_rows,
    read_changes,
    read_table,
    run_available_now,
)

# -- streaming transformations -------------------------------------------------


def read_log_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """A decoded log (Parquet files under ``path``) as a stream."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).options(**options).parquet(path)


def latest_by_key_updates(log: DataFrame) -> DataFrame:
    """Compaction updates: key, seq, value fields and ``_deleted`` for a tombstone."""
    t = summarize(log.where(F.col("key").isNotNull()), "key", [latest("last", F.col("value"), [F.col("seq")])])
    fields = [f.name for f in log.schema["value"].dataType.fields]
    names = {"checkedAt": "checked_at"}
    return t.select(
        "key",
        F.col("last.o0").alias("seq"),
        *[F.col(f"last.v.{f}").alias(names.get(f, f)) for f in fields],
        F.col("last.v").isNull().alias(DELETED_COLUMN),
    )


def current_projections(pairs: DataFrame, *lead: str) -> DataFrame:
    """Lead columns, key, product, quantity of the symmetric join's pairs that have a current stock."""
    return project_state(pairs, available(F.col("stock"), F.col("order.quantity")), *lead)


def compact_topic_updates(stock_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """topic, key, partition, offset, value and ``_deleted``: last valid record per topic and key."""

    def one(records: DataFrame, kind: str) -> DataFrame:
        valid = T.decode(records, kind).where(F.col("valid")).select(
            "topic", F.col("k.product").alias("key"), "timestamp", "partition", "offset", "tombstone", "raw_value"
        )
        return T.dedupe_landed(valid)

    both = one(stock_records, T.STOCK).unionByName(one(order_records, T.ORDER))
    last = summarize(
        both,
        ["topic", "key"],
        [latest("last", F.struct("tombstone", "raw_value"), [F.col("timestamp"), F.col("partition"), F.col("offset")])],
    )
    return last.select(
        "topic", "key", F.col("last.o1").alias("partition"), F.col("last.o2").alias("offset"),
        F.col("last.v.raw_value").alias("value"), F.col("last.v.tombstone").alias(DELETED_COLUMN),
    )


# -- runners: Parquet folders in, sink content out ----------------------------------


def _paths(work_dir: str) -> tuple[str, str]:
    return f"{work_dir}/checkpoint", f"{work_dir}/sink"


COMPACT_EVERY = 50


def run_updates(
    updates: DataFrame, work_dir: str, keys, spark: SparkSession, checkpoint_name: str = "main", mode: str = "update"
) -> DataFrame:
    """Run a query that emits changed rows into a changelog sink and return the current table.

    The sink writes a snapshot of the table every ``COMPACT_EVERY`` batches,
    so reading it back costs the table plus the batches since.
    """
    ck, sink = _paths(work_dir)
    writer = updates.writeStream.outputMode(mode).foreachBatch(ChangelogSink(sink, keys, COMPACT_EVERY))
    run_available_now(spark, writer, f"{ck}/{checkpoint_name}")
    return read_table(spark, sink, keys)


def run_append(rows: DataFrame, work_dir: str, spark: SparkSession, name: str = "rows") -> DataFrame:
    """Run an append-mode query into an exactly-once Parquet sink and return its content."""
    ck, sink = _paths(work_dir)
    path = f"{sink}/{name}"
    run_available_now(spark, rows.writeStream.outputMode("append").format("parquet").option("path", path), f"{ck}/{name}")
    return spark.read.parquet(path)


def stage(rows: DataFrame, work_dir: str, spark: SparkSession, name: str) -> DataFrame:
    """Run an append-mode query and return its output as a stream for the queries behind it.

    They find each row once, without decoding or deduplicating it again. Read
    without limits, so that a micro-batch holds whole micro-batches of this
    query and the arrival order is kept.
    """
    run_append(rows, work_dir, spark, name)
    return spark.readStream.schema(rows.schema).parquet(f"{_paths(work_dir)[1]}/{name}")


def count_staged(spark: SparkSession, staged: DataFrame, work_dir: str, name: str) -> int:
    """Rows that ``stage`` has written so far."""
    return spark.read.schema(staged.schema).parquet(f"{_paths(work_dir)[1]}/{name}").count()


def stage_topics(spark: SparkSession, stock_records: DataFrame, order_records: DataFrame, work_dir: str) -> DataFrame:
    """Decode both topics once, write the quarantine and return the ``decode_topics`` rows as a stream."""
    decoded = stage(T.decode_topics(stock_records, order_records), work_dir, spark, "decoded")
    run_append(T.quarantine_decoded(decoded), work_dir, spark, "quarantine")
    return decoded


def run_order_totals(spark: SparkSession, order_path: str, work_dir: str, **options) -> DataFrame:
    return run_updates(tables.order_totals(read_log_stream(spark, order_path, **options)), work_dir, "key", spark)


def run_latest_stock(spark: SparkSession, stock_path: str, work_dir: str, **options) -> DataFrame:
    return run_updates(tables.latest_stock(read_log_stream(spark, stock_path, **options)), work_dir, "key", spark)


def run_latest_by_key(spark: SparkSession, log_path: str, work_dir: str, **options) -> DataFrame:
    updates = latest_by_key_updates(read_log_stream(spark, log_path, **options))
    return run_updates(updates, work_dir, "key", spark)


def run_table_left_join(spark: SparkSession, stock_path: str, order_path: str, work_dir: str, **options) -> DataFrame:
    s, o = read_log_stream(spark, stock_path, **options), read_log_stream(spark, order_path, **options)
    return run_updates(tables.table_left_join(s, o), work_dir, "key", spark)


def _joined_logs(spark: SparkSession, stock_path: str, order_path: str, work_dir: str, joiner, **options) -> DataFrame:
    s, o = read_log_stream(spark, stock_path, **options), read_log_stream(spark, order_path, **options)
    n_rows = spark.read.parquet(stock_path).count() + spark.read.parquet(order_path).count()
    merged = merge_logs(s, o, keep_tombstones=True)
    return run_latest_join(spark, merged, ["key"], ["seq"], S.SIDE_STOCK, S.SIDE_ORDER, work_dir, joiner, n_rows=n_rows)


def run_atp(spark: SparkSession, rule: str, stock_path: str, order_path: str, work_dir: str, **options) -> DataFrame:
    """``rule`` cumulative or merged: latest projection per key; symmetric: every emitted row."""
    if rule == "symmetric":
        return _joined_logs(spark, stock_path, order_path, work_dir, lambda pairs: current_projections(pairs, "seq"), **options)
    s, o = read_log_stream(spark, stock_path, **options), read_log_stream(spark, order_path, **options)
    if rule == "cumulative":
        return run_updates(atp.atp_cumulative(s, o), work_dir, "key", spark)
    if rule == "merged":
        return run_updates(atp.atp_merged(s, o), work_dir, "key", spark)
    raise ValueError("rule must be cumulative, merged or symmetric")


def run_keyed_fold(
    spark: SparkSession, stock_path: str, order_path: str, work_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS, **options
) -> DataFrame:
    """The envelope fold maintained per micro-batch; returns the latest state per key."""
    s, o = read_log_stream(spark, stock_path, **options), read_log_stream(spark, order_path, **options)
    # Keys are counted in what has been written so far; one that grows hot later is cut from the next start on.
    written = spark.read.parquet(stock_path).select("key", "seq").unionByName(spark.read.parquet(order_path).select("key", "seq"))
    ranges = plan_ranges(written, "key", F.col("seq"), chunk_rows=chunk_rows)
    updates = folds.envelope_fold_updates(s, o, ranges)
    return run_updates(updates, work_dir, "key", spark, mode="append")


def run_symmetric_join(spark: SparkSession, stock_path: str, order_path: str, work_dir: str, **options) -> DataFrame:
    pairs = ("seq", "key", "side", "stock", "order")
    return _joined_logs(spark, stock_path, order_path, work_dir, lambda rows: rows.select(*pairs), **options)


def run_quarantine(spark: SparkSession, stock_path: str, order_path: str, work_dir: str, **options) -> DataFrame:
    s = T.read_records_stream(spark, stock_path, **options)
    o = T.read_records_stream(spark, order_path, **options)
    return run_append(TP.quarantine_malformed(s, o), work_dir, spark, "quarantine")


def run_compact_topics(spark: SparkSession, stock_path: str, order_path: str, work_dir: str, **options) -> DataFrame:
    s = T.read_records_stream(spark, stock_path, **options)
    o = T.read_records_stream(spark, order_path, **options)
    return run_updates(compact_topic_updates(s, o), work_dir, ["topic", "key"], spark)


class _ProjectionSink:
    """foreachBatch writer of changed projections as projection-stream records, one folder per batch."""

    def __init__(self, path: str):
        self.inner = ChangelogSink(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.inner(TP.projection_records(batch), batch_id)


def run_atp_topics(spark: SparkSession, rule: str, stock_path: str, order_path: str, work_dir: str, **options) -> DataFrame:
    """Replay both topics as streams: quarantine plus projection-stream records; returns the projections.

    For ``cumulative`` and ``merged`` the result is each key's latest
    projection; for ``symmetric`` every emitted projection with the
    coordinate of its triggering record.
    """
    ck, sink = _paths(work_dir)
    s = T.read_records_stream(spark, stock_path, **options)
    o = T.read_records_stream(spark, order_path, **options)
    decoded = stage_topics(spark, s, o, work_dir)
    out = f"{sink}/{S.PROJECTION_TOPIC}"
    if rule == "symmetric":
        lead = ("source_topic", "partition", "offset")

        def records(pairs: DataFrame) -> DataFrame:
            rows = current_projections(pairs, "topic", "partition", "offset")
            return TP.projection_records(rows.withColumnRenamed("topic", "source_topic"), *lead)

        written = run_latest_join(
            spark, TP.topic_log(s, o, decoded=decoded), ["key"], S.ARRIVAL_ORDER, S.SIDE_STOCK, S.SIDE_ORDER, work_dir, records,
            bucket_by=T.arrival_position(), n_rows=count_staged(spark, decoded, work_dir, "decoded"),
        )
        return written.select(F.col("source_topic").alias("topic"), "partition", "offset", "projection.*")
    if rule == "cumulative":
        updates = TP.atp_cumulative_topics(s, o, decoded)
    elif rule == "merged":
        updates = TP.atp_merged_topics(s, o, decoded)
    else:
        raise ValueError("rule must be cumulative, merged or symmetric")
    run_available_now(spark, updates.writeStream.outputMode("update").foreachBatch(_ProjectionSink(out)), f"{ck}/projections")
    return latest_rows(read_changes(spark, out).select("batch", "projection.*"), "key")


def run_table_left_join_topics(spark: SparkSession, stock_path: str, order_path: str, work_dir: str, **options) -> DataFrame:
    """Each product's latest stock count beside its order total, kept current as both topics land."""
    s = T.read_records_stream(spark, stock_path, **options)
    o = T.read_records_stream(spark, order_path, **options)
    run_append(TP.quarantine_malformed(s, o), work_dir, spark, "quarantine")
    return run_updates(TP.table_left_join_topics(s, o), f"{work_dir}/table", "key", spark)


# -- (spark, folder) bindings ---------------------------------------------------------


def _log_paths(folder: str) -> tuple[str, str]:
    return table_glob(folder, STOCK_LOG), table_glob(folder, ORDER_LOG)


def _record_paths(folder: str) -> tuple[str, str]:
    return table_glob(folder, STOCK_RECORDS), table_glob(folder, ORDER_RECORDS)


def atp_cumulative_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_atp(spark, "cumulative", *_log_paths(folder), new_run_dir(spark, "atp_cumulative_stream"))


def atp_merged_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_atp(spark, "merged", *_log_paths(folder), new_run_dir(spark, "atp_merged_stream"))


def atp_symmetric_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_atp(spark, "symmetric", *_log_paths(folder), new_run_dir(spark, "atp_symmetric_stream"))


def stream_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return run_order_totals(spark, table_glob(folder, ORDER_LOG), new_run_dir(spark, "stream_order_totals"))


def stream_latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    return run_latest_stock(spark, table_glob(folder, STOCK_LOG), new_run_dir(spark, "stream_latest_stock"))


def stream_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return run_latest_by_key(spark, table_glob(folder, STOCK_LOG), new_run_dir(spark, "stream_latest_by_key"))


def stream_table_left_join(spark: SparkSession, folder: str) -> DataFrame:
    return run_table_left_join(spark, *_log_paths(folder), new_run_dir(spark, "stream_table_left_join"))


def stream_symmetric_join(spark: SparkSession, folder: str) -> DataFrame:
    return run_symmetric_join(spark, *_log_paths(folder), new_run_dir(spark, "stream_symmetric_join"))


def keyed_fold_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_keyed_fold(spark, *_log_paths(folder), new_run_dir(spark, "keyed_fold_stream"))


def stream_quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, *_record_paths(folder), new_run_dir(spark, "stream_quarantine_malformed"))


def stream_compact_topics(spark: SparkSession, folder: str) -> DataFrame:
    return run_compact_topics(spark, *_record_paths(folder), new_run_dir(spark, "stream_compact_topics"))


def atp_cumulative_topics_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_atp_topics(spark, "cumulative", *_record_paths(folder), new_run_dir(spark, "atp_cumulative_topics_stream"))


def atp_merged_topics_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_atp_topics(spark, "merged", *_record_paths(folder), new_run_dir(spark, "atp_merged_topics_stream"))


def atp_symmetric_topics_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_atp_topics(spark, "symmetric", *_record_paths(folder), new_run_dir(spark, "atp_symmetric_topics_stream"))


def stream_table_left_join_topics(spark: SparkSession, folder: str) -> DataFrame:
    return run_table_left_join_topics(spark, *_record_paths(folder), new_run_dir(spark, "stream_table_left_join_topics"))
