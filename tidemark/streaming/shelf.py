"""Live value of the stock on each store's shelves.

Shelf counts (``units``, ``bins``) and prices (``amount``, ``currency``) arrive
as two topics keyed by store and product. Each record is paired with the other
side's current value; a tombstone removes its side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.codec import object_wire, parse_json, read_object
from tidemark.operators.joins import merge_sides
from tidemark.session import new_run_dir
from tidemark.sources import topics as T
from tidemark.sources.catalog import table_glob
from tidemark.streaming.jobs import count_staged, run_append, stage
from tidemark.streaming.running import run_latest_join

KEY = {"store": "long", "product": "string"}
SHELF = {"units": "long", "bins": "strings"}
PRICE = {"amount": "double", "currency": "string"}


def decode_typed(records: DataFrame, value: dict[str, str]) -> DataFrame:
    """Records with a non-null key with ``k`` and ``v`` decoded, and ``reason`` where one is malformed.

    The parsed and the decoded objects pass through ``explode``, which later
    expressions do not cross, so each is made once however often it is used.
    """
    sides = {"key": KEY, "value": value}
    parsed = F.struct(*[parse_json(F.col(c), object_wire(fields)).alias(c) for c, fields in sides.items()])
    json = records.where(F.col("key").isNotNull()).select("*", F.explode(F.array(parsed)).alias("json"))
    decoded = F.struct(*[read_object(F.col(f"json.{c}"), F.col(c), fields).alias(c[0]) for c, fields in sides.items()])
    read = json.select("*", F.explode(F.array(decoded)).alias("read")).select(*records.columns, "read.k", "read.v")
    reason = F.when(F.col("k").isNull(), "key").when(F.col("value").isNotNull() & F.col("v").isNull(), "value")
    return read.withColumn("reason", reason)


def typed_log(records: DataFrame, value: dict[str, str]) -> DataFrame:
    """store, product, arrival order and value of the valid records, each coordinate once."""
    valid = decode_typed(records, value).where(F.col("reason").isNull())
    return T.dedupe_landed(valid.select("k.*", *S.ARRIVAL_ORDER, F.col("v").alias("value")))


def malformed(records: DataFrame, value: dict[str, str]) -> DataFrame:
    """topic, partition, offset, reason, key, value of the records that cannot be decoded."""
    return T.dedupe_landed(
        decode_typed(records, value).where(F.col("reason").isNotNull()).select(*S.COORDINATES, "reason", "key", "value")
    )


def valued(pairs: DataFrame) -> DataFrame:
    """The pairs with both sides current, and the value of the units at the price."""
    return pairs.where(F.col("shelf").isNotNull() & F.col("price").isNotNull()).select(
        *S.COORDINATES, "store", "product", "shelf.units", "shelf.bins", F.col("price.amount").alias("price"),
        "price.currency", (F.col("shelf.units") * F.col("price.amount")).alias("shelf_value"),
    )


def run_shelf_value(spark: SparkSession, shelf_path: str, price_path: str, work_dir: str, **options) -> DataFrame:
    """One row per record after which a store's product has both a count and a price; resumes in ``work_dir``."""
    shelf = T.read_records_stream(spark, shelf_path, **options)
    price = T.read_records_stream(spark, price_path, **options)
    run_append(malformed(shelf, SHELF).unionByName(malformed(price, PRICE)), work_dir, spark, "quarantine")
    keys = list(KEY)
    merged = merge_sides(typed_log(shelf, SHELF), typed_log(price, PRICE), keys, S.ARRIVAL_ORDER, "shelf", "price")
    log = stage(merged, work_dir, spark, "log")
    return run_latest_join(
        spark, log, keys, S.ARRIVAL_ORDER, "shelf", "price", work_dir, valued,
        bucket_by=T.arrival_position(), n_rows=count_staged(spark, log, work_dir, "log"),
    )


def stream_shelf_value(spark: SparkSession, folder: str) -> DataFrame:
    paths = [table_glob(folder, name) for name in ("shelf_records", "price_records")]
    return run_shelf_value(spark, *paths, new_run_dir(spark, "stream_shelf_value"))
