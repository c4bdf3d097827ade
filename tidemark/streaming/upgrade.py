"""Replace a running projection job by a new one that starts from its saved state.

The old job's state at a cut is a small table: each product's current stock
count and current order, as the records that set them. The new job reads that
table as the earliest part of its stream, then only the records created after
the cut, and emits a projection for those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.operators.keyed import summarize
from tidemark.plans import rules
from tidemark.plans import topics as TP
from tidemark.session import new_run_dir
from tidemark.sources import topics as T
from tidemark.sources.catalog import ORDER_RECORDS, STOCK_RECORDS, table_glob
from tidemark.streaming.jobs import count_staged, current_projections, read_log_stream, stage_topics
from tidemark.streaming.running import run_latest_join


def current_values(stock_records: DataFrame, order_records: DataFrame, cut: Column) -> DataFrame:
    """The merged-log rows that are current at ``cut``: at most one stock count and one order per product.

    Records created later take no part. A deleted value leaves no row.
    """
    upto = F.col("timestamp") <= cut
    # Copies do not change a product's last record, so none have to be found.
    decoded = T.decode_topics(stock_records.where(upto), order_records.where(upto), deduplicate=False)
    log = T.merged_decoded(decoded)
    state = summarize(log, "key", rules.symmetric(S.ARRIVAL_ORDER))

    def side(measure: str, name: str) -> DataFrame:
        place = [F.col(f"{measure}.o{i}").alias(c) for i, c in enumerate(S.ARRIVAL_ORDER)]
        values = [(F.col(f"{measure}.v") if c == name else F.lit(None).cast(log.schema[c].dataType)).alias(c) for c in (S.SIDE_STOCK, S.SIDE_ORDER)]
        return state.where(F.col(f"{measure}.v").isNotNull()).select("key", *place, F.lit(name).alias("side"), *values)

    return side("s", S.SIDE_STOCK).unionByName(side("o", S.SIDE_ORDER))


def run_upgraded(
    spark: SparkSession, saved: str, stock_path: str, order_path: str, cut: Column, work_dir: str, **options
) -> DataFrame:
    """topic, partition, offset, key, product, quantity: the symmetric projections after ``cut``, each once.

    ``saved`` holds :func:`current_values` as Parquet. ``work_dir`` is new for a
    new job; call again with the same one to resume. ``options`` limit the
    micro-batches in which the topics are decoded.
    """
    later = F.col("timestamp") > cut
    s, o = (T.read_records_stream(spark, path, **options).where(later) for path in (stock_path, order_path))
    decoded = stage_topics(spark, s, o, work_dir)
    merged = read_log_stream(spark, saved).unionByName(TP.topic_log(s, o, decoded=decoded))

    def emitted(pairs: DataFrame) -> DataFrame:
        return current_projections(pairs.where(later), "topic", "partition", "offset")

    rows = run_latest_join(
        spark, merged, ["key"], S.ARRIVAL_ORDER, S.SIDE_STOCK, S.SIDE_ORDER, work_dir, emitted,
        bucket_by=T.arrival_position(), n_rows=count_staged(spark, decoded, work_dir, "decoded"),
    )
    return rows.select("topic", "partition", "offset", "key", "product", "quantity")


def upgrade_projection_job(spark: SparkSession, folder: str, cut: str = "2026-05-18 00:00:00 UTC") -> DataFrame:
    """Save the state of both topics at ``cut`` and run a new job from there over the later records."""
    run, at = new_run_dir(spark, "upgrade_projection_job"), F.lit(cut).cast("timestamp")
    paths = [table_glob(folder, name) for name in (STOCK_RECORDS, ORDER_RECORDS)]
    current_values(*[T.read_records(spark, path) for path in paths], at).write.parquet(f"{run}/saved")
    return run_upgraded(spark, f"{run}/saved", *paths, at, f"{run}/job")
