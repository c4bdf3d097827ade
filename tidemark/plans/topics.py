"""Jobs over landed topic records and the codecs that publish results.

The replays decode both topics (``sources.topics.scan``), order the records
by arrival (create time, topic, partition, offset) and run the same three
available-to-promise rules as the decoded-log jobs. ``replay_topics`` also
writes what a production run writes: the quarantine of undecodable records
and one ``projection-stream`` record per result row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.codec import (
    KEY_WIRE,
    decode_envelope,
    decode_key,
    decode_order,
    encode_envelope,
    encode_key,
    encode_order,
    encode_stock,
    parse_json,
    read_key,
)
from tidemark.operators.joins import latest
from tidemark.operators.keyed import SUM, Measure, plan_ranges, running, summarize, total, total_of
from tidemark.plans import rules
from tidemark.plans.atp import project_state
from tidemark.plans.tables import fold_envelopes
from tidemark.sources import topics as T

ORDER_BY = list(S.ARRIVAL_ORDER)


def scan_stock(stock_records: DataFrame) -> DataFrame:
    return T.scan(stock_records, T.STOCK)


def scan_orders(order_records: DataFrame) -> DataFrame:
    return T.scan(order_records, T.ORDER)


def quarantine_malformed(stock_records: DataFrame, order_records: DataFrame) -> DataFrame:
    return T.quarantine(stock_records, T.STOCK).unionByName(T.quarantine(order_records, T.ORDER))


def dedupe_landed_records(stock_records: DataFrame, order_records: DataFrame) -> DataFrame:
    return T.dedupe_landed(stock_records.select(*T.RECORD_COLUMNS).unionByName(order_records.select(*T.RECORD_COLUMNS)))


def topic_log(
    stock_records: DataFrame, order_records: DataFrame, *, keep_tombstones: bool = True, decoded: DataFrame | None = None
) -> DataFrame:
    """Merged log of both topics: key, arrival-order columns, side, stock, order.

    ``decoded`` may hold an already written ``decode_topics`` table, which
    then replaces decoding the two record tables.
    """
    d = T.decode_topics(stock_records, order_records) if decoded is None else decoded
    log = T.merged_decoded(d)
    if not keep_tombstones:
        log = log.where(F.col("stock").isNotNull() | F.col("order").isNotNull())
    return log


def atp_cumulative_topics(stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    log = topic_log(stock_records, order_records, keep_tombstones=False, decoded=decoded)
    return project_state(summarize(log, "key", rules.cumulative(ORDER_BY)), rules.cumulative_projection())


def atp_merged_topics(stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    log = topic_log(stock_records, order_records, keep_tombstones=False, decoded=decoded)
    return project_state(summarize(log, "key", rules.merged(ORDER_BY)), rules.last_values_projection())


def atp_symmetric_topics_snapshot(
    stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None
) -> DataFrame:
    """key, product, quantity: each product's current stock count less its current order.

    The last record of a product is the same with and without landed copies.
    So copies stay in, and each task combines its records before any are moved.
    """
    if decoded is None:
        decoded = T.decode_topics(stock_records, order_records, deduplicate=False)
    log = topic_log(stock_records, order_records, keep_tombstones=True, decoded=decoded)
    return project_state(summarize(log, "key", rules.symmetric(ORDER_BY)), rules.last_values_projection())


def atp_symmetric_topics(
    stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None, **scan_options
) -> DataFrame:
    """topic, partition, offset, key, product, quantity: one projection per triggering record."""
    log = topic_log(stock_records, order_records, keep_tombstones=True, decoded=decoded)
    state = running(
        log, "key", ORDER_BY, rules.symmetric(ORDER_BY), bucket_by=T.arrival_position(), **scan_options
    )
    return project_state(state, rules.last_values_projection(), "topic", "partition", "offset").select(
        "topic", "partition", "offset", "key", "product", "quantity"
    )


def _topic_changes(stock_records, order_records, measures, projection, decoded, keep_tombstones, **scan_options):
    log = topic_log(stock_records, order_records, keep_tombstones=keep_tombstones, decoded=decoded)
    state = running(log, "key", ORDER_BY, measures, bucket_by=T.arrival_position(), **scan_options)
    return project_state(state, projection, "topic", "partition", "offset").select(
        "topic", "partition", "offset", "key", "product", "quantity"
    )


def atp_cumulative_topics_changes(
    stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None, **scan_options
) -> DataFrame:
    """topic, partition, offset, key, product, quantity: the cumulative projection after each valid record."""
    return _topic_changes(
        stock_records, order_records, rules.cumulative(ORDER_BY), rules.cumulative_projection(), decoded, False,
        **scan_options,
    )


def atp_merged_topics_changes(
    stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None, **scan_options
) -> DataFrame:
    """topic, partition, offset, key, product, quantity: the merged projection after each valid record."""
    return _topic_changes(
        stock_records, order_records, rules.merged(ORDER_BY), rules.last_values_projection(), decoded, False,
        **scan_options,
    )


def atp_symmetric_topics_as_of(stock_records: DataFrame, order_records: DataFrame, as_of: Column) -> DataFrame:
    """key, product, quantity as they stood when only records created at or before ``as_of`` had arrived."""
    upto = F.col("timestamp") <= as_of
    return atp_symmetric_topics_snapshot(stock_records.where(upto), order_records.where(upto))


def atp_daily_history(stock_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """key, day, next_day, product, quantity: the cumulative projection at the close of each UTC day with records.

    A row holds from ``day`` up to, not including, ``next_day`` (null in a
    product's last row). The records are combined per product and day before
    the running scan, which therefore sees at most one row per day.
    """
    log = topic_log(stock_records, order_records, keep_tombstones=False)
    # Days are counted from the epoch, so the session's time zone has no part in them.
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    measures = rules.cumulative(ORDER_BY)
    daily = summarize(log.withColumn("day", day), ["key", "day"], measures)
    by_day = Window.partitionBy("key").orderBy("day")
    closing = daily.select(
        "key", "day", F.lead("day").over(by_day).alias("next_day"),
        *[(F.sum if m.kind == SUM else F.max)(m.name).over(by_day).alias(m.name) for m in measures],
    )
    return project_state(closing, rules.cumulative_projection(), "day", "next_day").select(
        "key", "day", "next_day", "product", "quantity"
    )


def stale_projections(
    stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None, **scan_options
) -> DataFrame:
    """key, product, quantity, deleted_at of products whose stock count was deleted after a projection was sent.

    Readers of the projections still hold ``product`` and ``quantity``, since
    a stock tombstone sends nothing.
    """
    log = topic_log(stock_records, order_records, keep_tombstones=True, decoded=decoded)
    before = running(
        log, "key", ORDER_BY, rules.symmetric(ORDER_BY), inclusive=False, bucket_by=T.arrival_position(), **scan_options
    )
    arrival = [F.col(c) for c in ORDER_BY]
    of_stock = F.col("side") == F.lit(S.SIDE_STOCK)
    sent = rules.last_values_projection()
    deletes = of_stock & F.col("stock").isNull() & sent.isNotNull()
    last = summarize(
        before,
        "key",
        [
            latest("deleted", sent, arrival, deletes),
            latest("counted", F.lit(True), arrival, of_stock & F.col("stock").isNotNull()),
        ],
    )
    at = [F.struct(*[F.col(f"{m}.o{i}") for i in range(len(ORDER_BY))]) for m in ("deleted", "counted")]
    return last.where(at[0] > at[1]).select(
        "key", "deleted.v.product", "deleted.v.quantity", F.col("deleted.o0").alias("deleted_at")
    )


def retraction_records(stale: DataFrame) -> DataFrame:
    """topic, key, value: a projection-stream tombstone for each stale projection."""
    return stale.select(
        F.lit(S.PROJECTION_TOPIC).alias("topic"), encode_key(F.col("key")).alias("key"),
        F.lit(None).cast("binary").alias("value"),
    )


def table_left_join_topics(stock_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """Each product's most recently checked stock count beside its order total and last ordered product."""
    log = topic_log(stock_records, order_records, keep_tombstones=False)
    last_order = latest("last_order", F.col("order.product"), [F.col(c) for c in ORDER_BY], F.col("order").isNotNull())
    state = summarize(log, "key", [*rules.cumulative(ORDER_BY), last_order])
    # The winning count's place: o0 is checkedAt, the arrival order follows.
    return state.where(F.col("best").isNotNull()).select(
        "key", F.col("best.o3").alias("stock_partition"), F.col("best.o4").alias("stock_offset"),
        F.col("best.v.product").alias("stock_product"), F.col("best.v.checkedAt").alias("checked_at"),
        F.col("best.v.quantity").alias("stock_quantity"), F.col("last_order.v").alias("order_product"),
        total_of("ordered").alias("order_quantity"),
    )


def count_discrepancies(
    stock_records: DataFrame, order_records: DataFrame, decoded: DataFrame | None = None, **scan_options
) -> DataFrame:
    """key, checked_at, quantity, previous_checked_at, previous_quantity, ordered, discrepancy.

    One row per stock count with an earlier one, by ``checkedAt``, of its
    product. ``ordered`` sums the orders created after the previous count and
    up to this one; ``discrepancy`` is what the shelf holds beyond the previous
    count less those orders: negative where stock is missing, positive where
    more came in than was recorded. Of counts checked at the same time the last
    arrived is used.

    Counts and orders go on one time line per product. The order total at a
    count, less that at the count before it, is what was ordered in between, so
    no count has to be joined with the orders of its time.
    """
    log = topic_log(stock_records, order_records, keep_tombstones=False, decoded=decoded)
    arrival = [F.col(c) for c in ORDER_BY]
    counts = summarize(
        log.where(F.col("stock").isNotNull()).withColumn("at", F.col("stock.checkedAt")), ["key", "at"],
        [latest("last", F.col("stock.quantity"), arrival)],
    )
    none = F.lit(None)
    # An order created just when a count was checked is part of that count, so it comes first.
    line = log.where(F.col("order").isNotNull()).select(
        "key", F.col("timestamp").alias("at"), F.lit(0).alias("is_count"), "topic", "partition", "offset",
        F.col("order.quantity").alias("ordered"), none.cast("double").alias("counted"),
    ).unionByName(
        counts.select(
            "key", "at", F.lit(1).alias("is_count"), none.cast("string").alias("topic"), none.cast("int").alias("partition"),
            none.cast("long").alias("offset"), none.cast("double").alias("ordered"), F.col("last.v").alias("counted"),
        )
    )
    position = F.unix_micros("at")
    ranges = plan_ranges(line, "key", position, **scan_options)
    totals = running(line, "key", ["at", "is_count", "topic", "partition", "offset"], total("sold", F.col("ordered")), ranges=ranges)
    at_counts = totals.where("is_count = 1").select("key", "at", "counted", "sold", "sold_large")
    previous = latest("previous", F.struct("counted", "sold", "sold_large"), [F.col("at")])
    pairs = running(at_counts, "key", "at", [previous], inclusive=False, ranges=ranges).where(F.col("previous").isNotNull())
    exact, large = (
        F.coalesce(c, F.lit(0)) - F.coalesce(F.col(f"previous.v.{n}"), F.lit(0)) for n, c in (("sold", F.col("sold")), ("sold_large", F.col("sold_large")))
    )
    found = pairs.select(
        "key", F.col("at").alias("checked_at"), F.col("counted").alias("quantity"), F.col("previous.o0").alias("previous_checked_at"),
        F.col("previous.v.counted").alias("previous_quantity"), (exact.cast("double") + large).alias("ordered"),
    )
    return found.withColumn("discrepancy", F.col("quantity") - F.col("previous_quantity") + F.col("ordered"))


def repartition_topics(stock_records: DataFrame, order_records: DataFrame, partitions: int, **scan_options) -> DataFrame:
    """The records of both topics over ``partitions`` new partitions, a product's all in one.

    Kafka's columns with the new ``partition`` and ``offset``, and
    ``source_partition`` and ``source_offset``. Products are told by their
    decoded key, so other spacing or escapes make no difference; records
    without a valid key are dealt by their bytes. Offsets rise with the arrival
    order from 0. Landed copies are left out and nothing else.
    """
    cols = T.RECORD_COLUMNS
    landed = stock_records.select(*cols).unionByName(order_records.select(*cols))
    product = read_key(F.col("json"), F.col("key"))
    name = F.when(product["ok"], product["product"].cast("binary")).otherwise(F.coalesce(F.col("key"), F.col("offset").cast("string").cast("binary")))
    # A key is parsed once: expressions do not cross the explode.
    parsed = landed.select("*", F.explode(F.array(parse_json(F.col("key"), KEY_WIRE))).alias("json"))
    dealt = parsed.select(*cols, F.pmod(F.xxhash64(name), F.lit(partitions)).cast("int").alias("to"))
    # A new partition is a key like any other: one with many records is numbered in ranges. They are found among
    # all landed records, which takes no more than keys and times; a few copies do not matter there.
    ranges = plan_ranges(dealt, ["topic", "to"], T.arrival_position(), **scan_options)
    placed = T.dedupe_landed(dealt).withColumn("old", F.struct("partition", "offset"))
    one = Measure("nth", SUM, F.lit(1).cast("long"))
    counted = running(placed, ["topic", "to"], ORDER_BY, [one], ranges=ranges)
    return counted.select(
        "key", "value", "topic", F.col("to").alias("partition"), (F.col("nth") - 1).alias("offset"), "timestamp", "timestampType",
        F.col("old.partition").alias("source_partition"), F.col("old.offset").alias("source_offset"),
    )


def producer_retries(
    stock_records: DataFrame, order_records: DataFrame, window_seconds: int = 60, **scan_options
) -> DataFrame:
    """topic, partition, offset, timestamp, key, previous_partition, previous_offset, ms_after.

    A record (distinct coordinate, non-null key) is listed when an earlier
    record of the same topic with identical key and value bytes arrived at
    most ``window_seconds`` before it: a producer retry, which every rule
    counts as a separate record. Groups of identical records are scanned with
    the hot-key splitting of ``operators.keyed.running``.
    """
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    both = T.dedupe_landed(
        stock_records.select(*cols).unionByName(order_records.select(*cols)).where(F.col("key").isNotNull())
    )
    prev = latest("prev", F.struct("timestamp", "partition", "offset"), [F.col(c) for c in ORDER_BY])
    t = running(
        both, ["topic", "key", "value"], ORDER_BY, [prev], inclusive=False, bucket_by=T.arrival_position(),
        **scan_options,
    )
    gap = F.unix_millis(F.col("timestamp")) - F.unix_millis(F.col("prev.v.timestamp"))
    return t.where(F.col("prev").isNotNull() & (gap <= F.lit(window_seconds * 1000))).select(
        "topic", "partition", "offset", "timestamp", "key",
        F.col("prev.v.partition").alias("previous_partition"),
        F.col("prev.v.offset").alias("previous_offset"),
        gap.alias("ms_after"),
    )


def compact_topics(stock_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """The last valid record per topic and product with Kafka's columns, unless it is a tombstone."""

    def one(records: DataFrame, kind: str) -> DataFrame:
        valid = T.decode(records, kind).where(F.col("valid")).select(
            "topic", F.col("k.product").alias("key"), "timestamp", "partition", "offset",
            "tombstone", "raw_key", "raw_value", "timestampType",
        )
        return T.dedupe_landed(valid)

    both = one(stock_records, T.STOCK).unionByName(one(order_records, T.ORDER))
    last = summarize(
        both,
        ["topic", "key"],
        [
            latest(
                "last",
                F.struct("tombstone", "raw_key", "raw_value", "timestampType"),
                [F.col("timestamp"), F.col("partition"), F.col("offset")],
            )
        ],
    )
    return last.where(~F.col("last.v.tombstone")).select(
        F.col("last.v.raw_key").alias("key"), F.col("last.v.raw_value").alias("value"), "topic",
        F.col("last.o1").alias("partition"), F.col("last.o2").alias("offset"), F.col("last.o0").alias("timestamp"),
        F.col("last.v.timestampType").alias("timestampType"),
    )


def by_product(records: DataFrame) -> DataFrame:
    """topic, key, partition, offset, value of records, with the key's product as ``key``."""
    return records.select("topic", decode_key(F.col("key"))["product"].alias("key"), "partition", "offset", "value")


def copartition_violations(stock_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """key, stock_partitions, order_partitions for keys spread over several partition numbers.

    Partition sets are idempotent under landed copies, so no deduplication
    (and no shuffle by coordinate) is needed.
    """
    s = T.valid_key(stock_records).select("key", F.lit(S.SIDE_STOCK).alias("side"), "partition")
    o = T.valid_key(order_records).select("key", F.lit(S.SIDE_ORDER).alias("side"), "partition")
    sets = s.unionByName(o).groupBy("key").agg(
        F.array_sort(F.collect_set(F.when(F.col("side") == S.SIDE_STOCK, F.col("partition")))).alias("stock_partitions"),
        F.array_sort(F.collect_set(F.when(F.col("side") == S.SIDE_ORDER, F.col("partition")))).alias("order_partitions"),
    )
    return sets.where(F.size(F.array_union("stock_partitions", "order_partitions")) > 1)


# -- publishing --------------------------------------------------------------


def encode_stock_log(stock_log: DataFrame) -> DataFrame:
    """seq, topic, key, value: the stock log as stock-stream records."""
    return stock_log.select(
        "seq", F.lit(S.STOCK_TOPIC).alias("topic"), encode_key(F.col("key")).alias("key"),
        encode_stock(F.col("value")).alias("value"),
    )


def encode_order_log(order_log: DataFrame) -> DataFrame:
    """seq, topic, key, value: the order log as order-stream records."""
    return order_log.select(
        "seq", F.lit(S.ORDER_TOPIC).alias("topic"), encode_key(F.col("key")).alias("key"),
        encode_order(F.col("value")).alias("value"),
    )


def projection_records(projections: DataFrame, *lead: str) -> DataFrame:
    """lead columns, topic, key, value: projection rows as projection-stream records.

    ``projection`` holds the typed row beside the encoded one, for readers in Spark.
    """
    return projections.select(
        *lead, F.lit(S.PROJECTION_TOPIC).alias("topic"), encode_key(F.col("key")).alias("key"),
        encode_order(F.struct("product", "quantity")).alias("value"), F.struct("key", "product", "quantity").alias("projection"),
    )


def decode_projection_records(records: DataFrame, *lead: str) -> DataFrame:
    """Inverse of ``projection_records``: lead columns, key, product, quantity."""
    k = decode_key(F.col("key"))
    v = decode_order(F.col("value"))
    return records.select(*lead, k.alias("k"), v.alias("v")).select(
        *lead, F.col("k.product").alias("key"), F.col("v.product").alias("product"), F.col("v.quantity").alias("quantity")
    )


def export_envelopes(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """key, value: the folded (last stock, last order) state as JSON envelopes."""
    f = fold_envelopes(stock_log, order_log)
    return f.select("key", encode_envelope(F.col("stock"), F.col("order")).alias("value"))


def import_envelopes(envelopes: DataFrame, *, on_malformed: str = "fail") -> DataFrame:
    """key, stock, order from JSON envelopes; a malformed one fails the job or, with 'skip', is dropped."""
    d = envelopes.select("key", decode_envelope(F.col("value")).alias("e"))
    if on_malformed == "skip":
        d = d.where(F.col("e.ok"))
    elif on_malformed == "fail":
        d = d.select(
            "key",
            F.when(F.col("e.ok"), F.col("e")).otherwise(F.raise_error(F.lit("malformed envelope"))).alias("e"),
        )
    else:
        raise ValueError("on_malformed must be 'fail' or 'skip'")
    return d.select("key", F.col("e.stock").alias("stock"), F.col("e.order").alias("order"))


def replay_topics(
    spark: SparkSession,
    stock_records: DataFrame,
    order_records: DataFrame,
    rule: str,
    out_dir: str,
) -> DataFrame:
    """Replay both topics through ``rule`` and write the quarantine and projection records.

    ``rule`` is ``cumulative``, ``merged`` or ``symmetric`` (per-record
    projections). The topics are decoded once into ``<out_dir>/decoded``;
    the quarantine goes to ``<out_dir>/quarantine`` and the results to
    ``<out_dir>/projection-stream`` (Kafka columns, Parquet). Returns the
    projections read back from what was written.
    """
    T.decode_topics(stock_records, order_records).write.mode("errorifexists").parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded")
    T.write_records(T.quarantine_decoded(decoded), f"{out_dir}/quarantine", mode="errorifexists")
    if rule == "cumulative":
        lead, rows = (), atp_cumulative_topics(stock_records, order_records, decoded)
    elif rule == "merged":
        lead, rows = (), atp_merged_topics(stock_records, order_records, decoded)
    elif rule == "symmetric":
        lead = ("source_topic", "partition", "offset")
        rows = atp_symmetric_topics(stock_records, order_records, decoded).withColumnRenamed("topic", "source_topic")
    else:
        raise ValueError("rule must be cumulative, merged or symmetric")
    T.write_records(projection_records(rows, *lead), f"{out_dir}/{S.PROJECTION_TOPIC}", mode="errorifexists")
    back = spark.read.parquet(f"{out_dir}/{S.PROJECTION_TOPIC}").select(*lead, "projection.*")
    if rule == "symmetric":
        back = back.withColumnRenamed("source_topic", "topic").select(
            "topic", "partition", "offset", "key", "product", "quantity"
        )
    return back


# -- reference SQL (DuckDB, over views stock_records and order_records) --------


def _decoded_sql(table: str, kind: str) -> str:
    """Distinct coordinates with a non-null key, decoded strictly; ``ok`` marks decodable rows."""
    key = "decode(key)"
    val = "decode(value)"
    checks = [f"json_type({val}, '$.product') = 'VARCHAR'"]
    if kind == T.STOCK:
        checks.append(f"json_type({val}, '$.checkedAt') IN ('BIGINT', 'UBIGINT')")
    checks.append(f"json_type({val}, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')")
    checked = (
        f"epoch_ms(CAST(json_extract({val}, '$.checkedAt') AS BIGINT))" if kind == T.STOCK else "NULL"
    )
    return f"""
    SELECT topic, "partition", "offset", "timestamp", key AS raw_key, value AS raw_value,
           CASE WHEN json_valid({key}) THEN
                CASE WHEN json_type({key}) = 'OBJECT' AND json_type({key}, '$.product') = 'VARCHAR'
                     THEN json_extract_string({key}, '$.product') END END AS k,
           value IS NULL AS tombstone,
           CASE WHEN value IS NULL THEN TRUE
                WHEN json_valid({val}) THEN
                     coalesce(json_type({val}) = 'OBJECT' AND {' AND '.join(checks)}, FALSE)
                ELSE FALSE END AS value_ok,
           CASE WHEN value IS NOT NULL AND json_valid({val}) AND json_type({val}) = 'OBJECT'
                     AND json_type({val}, '$.product') = 'VARCHAR'
                THEN json_extract_string({val}, '$.product') END AS product,
           CASE WHEN value IS NOT NULL AND json_valid({val}) AND json_type({val}) = 'OBJECT'
                     AND {' AND '.join(checks)} THEN {checked} END AS checked_at,
           CASE WHEN value IS NOT NULL AND json_valid({val}) AND json_type({val}) = 'OBJECT'
                     AND json_type({val}, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract({val}, '$.quantity') AS DOUBLE) END AS quantity
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {table}) WHERE key IS NOT NULL
    """


DECODED_STOCK_SQL = _decoded_sql("stock_records", T.STOCK)
DECODED_ORDERS_SQL = _decoded_sql("order_records", T.ORDER)

SCAN_STOCK_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", k AS key, tombstone, product, checked_at, quantity
FROM ({DECODED_STOCK_SQL}) WHERE k IS NOT NULL AND value_ok
"""

SCAN_ORDERS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", k AS key, tombstone, product, quantity
FROM ({DECODED_ORDERS_SQL}) WHERE k IS NOT NULL AND value_ok
"""

QUARANTINE_MALFORMED_SQL = f"""
SELECT topic, "partition", "offset", CASE WHEN k IS NULL THEN 'key' ELSE 'value' END AS reason,
       raw_key AS key, raw_value AS value
FROM (SELECT * FROM ({DECODED_STOCK_SQL}) UNION ALL SELECT * FROM ({DECODED_ORDERS_SQL}))
WHERE k IS NULL OR NOT value_ok
"""

DEDUPE_LANDED_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM (SELECT * FROM stock_records UNION ALL SELECT * FROM order_records)
"""

_TOPIC_LOG_SQL = f"""
SELECT 'stock' AS side, k AS key, "timestamp", topic, "partition", "offset", tombstone, product, checked_at, quantity
FROM ({DECODED_STOCK_SQL}) WHERE k IS NOT NULL AND value_ok
UNION ALL
SELECT 'order', k, "timestamp", topic, "partition", "offset", tombstone, product, NULL, quantity
FROM ({DECODED_ORDERS_SQL}) WHERE k IS NOT NULL AND value_ok
"""

ATP_CUMULATIVE_TOPICS_SQL = f"""
WITH m AS ({_TOPIC_LOG_SQL}),
     s AS (SELECT key, product, quantity FROM m WHERE side = 'stock' AND NOT tombstone
           QUALIFY row_number() OVER (PARTITION BY key
                   ORDER BY checked_at DESC, "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1),
     o AS (SELECT key, sum(quantity) AS quantity FROM m WHERE side = 'order' AND NOT tombstone GROUP BY key)
SELECT s.key, s.product, s.quantity - coalesce(o.quantity, 0) AS quantity FROM s LEFT JOIN o ON o.key = s.key
"""

ATP_MERGED_TOPICS_SQL = f"""
WITH m AS ({_TOPIC_LOG_SQL}),
     s AS (SELECT key, product, quantity FROM m WHERE side = 'stock' AND NOT tombstone
           QUALIFY row_number() OVER (PARTITION BY key
                   ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1),
     o AS (SELECT key, quantity FROM m WHERE side = 'order' AND NOT tombstone
           QUALIFY row_number() OVER (PARTITION BY key
                   ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1)
SELECT s.key, s.product, s.quantity - coalesce(o.quantity, 0) AS quantity FROM s LEFT JOIN o ON o.key = s.key
"""

ATP_SYMMETRIC_TOPICS_SNAPSHOT_SQL = f"""
WITH m AS ({_TOPIC_LOG_SQL}),
     cur AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY key, side
                   ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1)
SELECT s.key, s.product, s.quantity - coalesce(CASE WHEN NOT o.tombstone THEN o.quantity END, 0) AS quantity
FROM cur s LEFT JOIN cur o ON o.key = s.key AND o.side = 'order'
WHERE s.side = 'stock' AND NOT s.tombstone
"""

ATP_SYMMETRIC_TOPICS_SQL = f"""
WITH m AS ({_TOPIC_LOG_SQL}),
     t AS (SELECT *,
                  max(CASE WHEN side = 'stock' THEN {{'t': "timestamp", 'tp': topic, 'p': "partition", 'o': "offset",
                                                      'd': tombstone, 'pr': product, 'q': quantity}} END) OVER w AS s,
                  max(CASE WHEN side = 'order' THEN {{'t': "timestamp", 'tp': topic, 'p': "partition", 'o': "offset",
                                                      'd': tombstone, 'q': quantity}} END) OVER w AS od
           FROM m WINDOW w AS (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT topic, "partition", "offset", key, s.pr AS product,
       s.q - coalesce(CASE WHEN NOT od.d THEN od.q END, 0) AS quantity
FROM t WHERE s IS NOT NULL AND NOT s.d
"""

COMPACT_TOPICS_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_STOCK_SQL}) UNION ALL SELECT * FROM ({DECODED_ORDERS_SQL})),
     last AS (SELECT * FROM d WHERE k IS NOT NULL AND value_ok
              QUALIFY row_number() OVER (PARTITION BY topic, k ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT topic, k AS key, "partition", "offset", raw_value AS value FROM last WHERE NOT tombstone
"""

COPARTITION_VIOLATIONS_SQL = f"""
WITH d AS (SELECT 'stock' AS side, * FROM ({DECODED_STOCK_SQL})
           UNION ALL SELECT 'order', * FROM ({DECODED_ORDERS_SQL})),
     g AS (SELECT k AS key,
                  coalesce(list_sort(list_distinct(list("partition") FILTER (WHERE side = 'stock'))), []) AS stock_partitions,
                  coalesce(list_sort(list_distinct(list("partition") FILTER (WHERE side = 'order'))), []) AS order_partitions,
                  count(DISTINCT "partition") AS n
           FROM d WHERE k IS NOT NULL GROUP BY k)
SELECT key, stock_partitions, order_partitions FROM g WHERE n > 1
"""

ATP_CUMULATIVE_TOPICS_CHANGES_SQL = f"""
WITH m AS (SELECT * FROM ({_TOPIC_LOG_SQL}) WHERE NOT tombstone),
     t AS (SELECT *,
                  max(CASE WHEN side = 'stock' THEN {{'c': checked_at, 't': "timestamp", 'tp': topic, 'p': "partition",
                                                      'o': "offset", 'pr': product, 'q': quantity}} END) OVER w AS s,
                  sum(CASE WHEN side = 'order' THEN quantity END) OVER w AS ordered
           FROM m WINDOW w AS (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT topic, "partition", "offset", key, s.pr AS product, s.q - coalesce(ordered, 0) AS quantity
FROM t WHERE s IS NOT NULL
"""

ATP_MERGED_TOPICS_CHANGES_SQL = f"""
WITH m AS (SELECT * FROM ({_TOPIC_LOG_SQL}) WHERE NOT tombstone),
     t AS (SELECT *,
                  max(CASE WHEN side = 'stock' THEN {{'t': "timestamp", 'tp': topic, 'p': "partition", 'o': "offset",
                                                      'pr': product, 'q': quantity}} END) OVER w AS s,
                  max(CASE WHEN side = 'order' THEN {{'t': "timestamp", 'tp': topic, 'p': "partition", 'o': "offset",
                                                      'q': quantity}} END) OVER w AS od
           FROM m WINDOW w AS (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT topic, "partition", "offset", key, s.pr AS product, s.q - coalesce(od.q, 0) AS quantity
FROM t WHERE s IS NOT NULL
"""

PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
           FROM (SELECT * FROM stock_records UNION ALL SELECT * FROM order_records) WHERE key IS NOT NULL),
     t AS (SELECT *, lag("timestamp") OVER w AS prev_ts, lag("partition") OVER w AS previous_partition,
                  lag("offset") OVER w AS previous_offset
           FROM r WINDOW w AS (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset"))
SELECT topic, "partition", "offset", "timestamp", key, previous_partition, previous_offset,
       epoch_ms("timestamp") - epoch_ms(prev_ts) AS ms_after
FROM t WHERE prev_ts IS NOT NULL AND epoch_ms("timestamp") - epoch_ms(prev_ts) <= 60000
"""
