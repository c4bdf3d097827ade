"""Topic records: Kafka-shaped key/value rows, landed files or a live topic.

A record has Kafka's source columns ``key, value, topic, partition, offset,
timestamp, timestampType``. Landed files may hold the same record twice
(same coordinate ``topic, partition, offset``); such copies count once. A
producer retry has a new offset and counts again.

``scan`` decodes one topic strictly (see ``functions.codec``): records with a
null key are skipped, records whose key or value cannot be decoded go to
``quarantine`` with their coordinate and raw bytes, and the rest become
typed rows with a ``tombstone`` flag. Together, scan and quarantine cover
every distinct coordinate with a non-null key exactly once.

Arrival order across both topics is ``timestamp, topic, partition, offset``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.codec import KEY_WIRE, ORDER_WIRE, STOCK_WIRE, decode_key, parse_json, read_key, read_order, read_stock

STOCK = "stock"
ORDER = "order"

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_records(spark: SparkSession, path: str | None = None, *, fmt: str = "parquet", **options) -> DataFrame:
    """Batch read of topic records from files (default Parquet) or, with ``fmt='kafka'``, a topic."""
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*RECORD_COLUMNS)


def read_records_stream(
    spark: SparkSession, path: str | None = None, *, fmt: str = "parquet", **options
) -> DataFrame:
    """Streaming read of topic records; files need the record schema, Kafka supplies its own."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(S.TOPIC_RECORD)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*RECORD_COLUMNS)


def dedupe_landed(records: DataFrame) -> DataFrame:
    """One row per coordinate; copies at one coordinate are identical, so any may stay."""
    return records.dropDuplicates(S.COORDINATES)


def _codec(kind: str):
    if kind == STOCK:
        return STOCK_WIRE, read_stock
    if kind == ORDER:
        return ORDER_WIRE, read_order
    raise ValueError(f"kind must be {STOCK!r} or {ORDER!r}")


def decode(records: DataFrame, kind: str) -> DataFrame:
    """Records with a non-null key, decoded: coordinates, timestamp, raw bytes and
    ``k`` (key struct), ``v`` (value struct), ``tombstone``, ``valid``.

    The parsed JSON passes through ``explode``, which filters on it do not
    cross, so each value is parsed once however the result is filtered.
    """
    wire, read_value = _codec(kind)
    parsed = F.struct(parse_json(F.col("key"), KEY_WIRE).alias("k"), parse_json(F.col("value"), wire).alias("v"))
    out = (
        records.where(F.col("key").isNotNull())
        .withColumn("parsed", parsed)
        .select("*", F.explode(F.array("parsed")).alias("json"))
        .select(
            "topic", "partition", "offset", "timestamp", "timestampType",
            F.col("key").alias("raw_key"), F.col("value").alias("raw_value"),
            read_key(F.col("json.k"), F.col("key")).alias("k"), read_value(F.col("json.v"), F.col("value")).alias("v"),
        )
    )
    tomb = F.col("raw_value").isNull()
    return out.select(
        "*",
        tomb.alias("tombstone"),
        (F.col("k.ok") & (tomb | F.col("v.ok"))).alias("valid"),
    )


def scan(records: DataFrame, kind: str, *, deduplicate: bool = True) -> DataFrame:
    """Typed rows of one topic: coordinates, timestamp, key, tombstone and the value's fields.

    Copies of a coordinate are identical, so they decode alike; deduplicating
    after decoding shuffles only the typed columns of the valid records.
    """
    d = decode(records, kind).where(F.col("valid"))
    fields = [("product", "v.product")]
    if kind == STOCK:
        fields.append(("checked_at", "v.checkedAt"))
    fields.append(("quantity", "v.quantity"))
    out = d.select(
        "topic", "partition", "offset", "timestamp", F.col("k.product").alias("key"), "tombstone",
        *[F.when(~F.col("tombstone"), F.col(src_name)).alias(name) for name, src_name in fields],
    )
    return dedupe_landed(out) if deduplicate else out


def quarantine(records: DataFrame, kind: str, *, deduplicate: bool = True) -> DataFrame:
    """topic, partition, offset, reason ('key' or 'value'), key, value of undecodable records.

    Filtering before deduplicating keeps the shuffle (and, on a stream, the
    deduplication state) to the few malformed records.
    """
    d = decode(records, kind).where(~F.col("valid"))
    out = d.select(
        "topic",
        "partition",
        "offset",
        F.when(~F.col("k.ok"), F.lit("key")).otherwise(F.lit("value")).alias("reason"),
        F.col("raw_key").alias("key"),
        F.col("raw_value").alias("value"),
    )
    return dedupe_landed(out) if deduplicate else out


def decode_topic(records: DataFrame, kind: str, *, deduplicate: bool = True) -> DataFrame:
    """One topic decoded in one pass and deduplicated by coordinate.

    One row per distinct coordinate with a non-null key: coordinates,
    timestamp, ``side``, ``key`` (null if malformed), ``valid``,
    ``tombstone``, the typed value fields, and the raw bytes of malformed
    records only. Writing this once lets the quarantine and every rule read
    typed columns instead of parsing JSON again. With ``deduplicate=False``
    copies stay in and no record is moved.
    """
    # Dealing the records by coordinate first spreads the parsing evenly, whatever files they come from.
    d = decode(dedupe_landed(records.where(F.col("key").isNotNull())) if deduplicate else records, kind)
    bad = ~F.col("valid")
    return d.select(
        "topic", "partition", "offset", "timestamp",
        F.lit(kind).alias("side"),
        F.col("k.product").alias("key"),
        F.col("k.ok").alias("key_ok"),
        "valid",
        "tombstone",
        F.col("v.product").alias("product"),
        (F.col("v.checkedAt") if kind == STOCK else F.lit(None).cast("timestamp")).alias("checked_at"),
        F.col("v.quantity").alias("quantity"),
        F.when(bad, F.col("raw_key")).alias("raw_key"),
        F.when(bad, F.col("raw_value")).alias("raw_value"),
    )


def decode_topics(stock_records: DataFrame, order_records: DataFrame, *, deduplicate: bool = True) -> DataFrame:
    """Both topics by :func:`decode_topic`; a coordinate includes its topic, so each is deduplicated on its own."""
    return decode_topic(stock_records, STOCK, deduplicate=deduplicate).unionByName(
        decode_topic(order_records, ORDER, deduplicate=deduplicate)
    )


def scan_decoded(decoded: DataFrame) -> DataFrame:
    """The valid rows of a ``decode_topic`` table as :func:`scan` returns them."""
    return decoded.where("valid").select(
        "topic", "partition", "offset", "timestamp", "key", "tombstone",
        *[F.when(~F.col("tombstone"), F.col(c)).alias(c) for c in ("product", "checked_at", "quantity")],
    )


def quarantine_decoded(decoded: DataFrame) -> DataFrame:
    """The quarantine rows of a ``decode_topics`` table."""
    return decoded.where(~F.col("valid")).select(
        "topic", "partition", "offset",
        F.when(~F.col("key_ok"), F.lit("key")).otherwise(F.lit("value")).alias("reason"),
        F.col("raw_key").alias("key"), F.col("raw_value").alias("value"),
    )


def merged_decoded(decoded: DataFrame) -> DataFrame:
    """Merged log (key, arrival order, side, stock, order) of the valid rows of ``decode_topics``."""
    v = decoded.where(F.col("valid"))
    live = ~F.col("tombstone")
    is_stock = F.col("side") == F.lit(STOCK)
    stock = F.struct(F.col("product"), F.col("checked_at").alias("checkedAt"), F.col("quantity")).cast(S.STOCK)
    order = F.struct(F.col("product"), F.col("quantity")).cast(S.ORDER)
    return v.select(
        "key", *S.ARRIVAL_ORDER,
        F.when(is_stock, F.lit(S.SIDE_STOCK)).otherwise(F.lit(S.SIDE_ORDER)).alias("side"),
        F.when(is_stock & live, stock).alias(S.SIDE_STOCK),
        F.when(~is_stock & live, order).alias(S.SIDE_ORDER),
    )


def arrival_position() -> Column:
    """Numeric position along the arrival order, used to cut large keys into ranges."""
    return F.unix_micros(F.col("timestamp"))


def valid_key(records: DataFrame) -> DataFrame:
    """Records whose key decodes, whatever their value, with the decoded ``product`` as ``key``."""
    k = decode_key(F.col("key"))
    return records.where(F.col("key").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", k.alias("k"), F.col("value")
    ).where(F.col("k.ok")).select("topic", "partition", "offset", "timestamp", F.col("k.product").alias("key"), "value")


def write_records(
    records: DataFrame, path: str | None = None, *, fmt: str = "parquet", mode: str = "errorifexists", **options
) -> None:
    """Write topic records to files with Kafka's columns, or to a topic with ``fmt='kafka'``.

    The default refuses to write into an existing folder; pass ``mode='append'`` to add to one.
    """
    w = records.write.format(fmt).mode(mode).options(**options)
    if path is None:
        w.save()
    else:
        w.save(path)
