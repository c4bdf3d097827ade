"""Exact duplicates through an extendible-hash index on shared files.

Texts are entries of an index over a 64-bit key. A directory of key prefixes
says which bucket an entry belongs to: it doubles while a bucket is overfull,
and only the overfull buckets split. Every text is sent through the directory
to the task that owns its bucket, a range of keys. There the texts are compared
byte by byte, and different texts that share a key are chained under it.

Copies of the commonest texts are combined before they are sent, so a text that
makes up a third of the table costs its owner no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Buckets hold 64 keys, and more in a table so large that the directory would outgrow what every task can hold.
BUCKET_KEYS = 64
MOST_BUCKETS = 20_000

# A text with more than this share of the rows is combined before it is sent; there can be no more than 1,000 such texts.
COMMON_SHARE = 0.001


def normalised(text: str) -> Column:
    """The text without ASCII white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def split_directory(counts: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """Buckets as (local depth, prefix), given the entries under each ``depth``-bit prefix.

    Starts from one bucket and doubles while one is overfull; a bucket that is
    still overfull at ``depth`` bits stays.
    """
    buckets, full = {(0, 0)}, {(0, 0): sum(counts.values())}
    for bits in range(1, depth + 1):
        overfull = {b for b in buckets if b[0] == bits - 1 and full[b] > capacity}
        if not overfull:
            break
        for p, n in counts.items():
            b = (bits, p >> (depth - bits))
            if (bits - 1, b[1] >> 1) in overfull:
                full[b] = full.get(b, 0) + n
        halves = {(bits, p << 1 | half) for _, p in overfull for half in (0, 1)}
        buckets = (buckets - overfull) | halves
        full |= {b: full.get(b, 0) for b in halves}
    return sorted(buckets)


def _compare(texts: DataFrame, place: Sequence[str]) -> DataFrame:
    """Equal texts as one row with their number and the copy that stays. Grouping by a text compares its bytes."""
    return texts.groupBy(*place, "key", "normal").agg(F.sum("n").alias("n"), F.min("best").alias("best"))


def index_texts(
    docs: DataFrame, index_dir: str, doc_id: str = "doc_id", text: str = "text", bucket_keys: int = BUCKET_KEYS
) -> DataFrame:
    """Write the index of all texts and return it: ``bucket``, ``key`` and the ``chain`` of different texts with that key.

    Each link of a chain has the text's ``digest`` (SHA-256), ``group_size``
    and ``keep_id``. ``index_dir`` must be new.
    """
    spark = docs.sparkSession
    texts = docs.select(
        normalised(text).alias("normal"),
        # The least of these stays: rows with an id first, then the longest text, then the smallest id.
        F.struct(
            F.col(doc_id).isNull().alias("unnamed"), (-F.char_length(F.coalesce(F.col(text), F.lit("")))).alias("shortness"),
            F.col(doc_id).alias("id"),
        ).alias("best"),
        F.lit(1).cast("long").alias("n"),
    ).withColumn("key", F.xxhash64("normal"))

    texts.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{index_dir}/keys")
    keys = spark.read.parquet(f"{index_dir}/keys")
    size = keys.agg(F.count("*").alias("keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).first()
    common = [r["key"] for r in keys.where(F.col("n") > max(1, int(size["rows"] * COMMON_SHARE))).select("key").collect()]

    capacity = max(bucket_keys, size["keys"] // MOST_BUCKETS)
    depth = max(1, (size["keys"] // capacity).bit_length() + 2)
    prefix = F.shiftrightunsigned("key", 64 - depth)
    # At most eight prefixes for each bucket's worth of keys reach the driver.
    counts = {r["prefix"]: r["count"] for r in keys.groupBy(prefix.alias("prefix")).count().collect()}
    directory = spark.createDataFrame(
        [(n, (p << (depth - bits)) + i) for n, (bits, p) in enumerate(split_directory(counts, depth, capacity)) for i in range(1 << (depth - bits))],
        "bucket int, prefix long",
    )

    if common:
        is_common = F.col("key").isin(common)
        texts = texts.where(~is_common).unionByName(_compare(texts.where(is_common), []))
    sent = texts.withColumn("prefix", prefix).join(F.broadcast(directory), "prefix").repartition("bucket")
    link = F.struct(F.unhex(F.sha2("normal", 256)).alias("digest"), F.col("n").alias("group_size"), F.col("best.id").alias("keep_id"))
    chains = _compare(sent, ["bucket"]).select("bucket", "key", link.alias("link")).groupBy("bucket", "key").agg(F.collect_list("link").alias("chain"))
    chains.sortWithinPartitions("bucket", "key").write.parquet(f"{index_dir}/buckets")
    return spark.read.parquet(f"{index_dir}/buckets")


def mark_duplicates(
    docs: DataFrame, index_dir: str, doc_id: str = "doc_id", text: str = "text", bucket_keys: int = BUCKET_KEYS
) -> DataFrame:
    """``docs`` with ``keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are the same after deleting ASCII white space; a
    null text counts as empty. Of equal texts the one with the most code
    points stays, among those the one with the smallest id. Rows that share an
    id are one document and stay or go together; null ids stay only where a
    group has no other. Columns of those four names are replaced. An empty
    table gives an empty result. ``index_dir`` must be new.
    """
    index = index_texts(docs, index_dir, doc_id, text, bucket_keys).select(F.col("key").alias("__key"), F.col("chain").alias("__chain"))
    own = docs.drop("keep_id", "group_size", "kept", "text_sha256").withColumn("__normal", normalised(text))
    own = own.withColumns({"__key": F.xxhash64("__normal"), "__digest": F.unhex(F.sha2("__normal", 256))}).drop("__normal")
    found = own.join(index, "__key", "left").withColumn("__link", F.filter("__chain", lambda link: link["digest"] == F.col("__digest"))[0])
    return found.withColumns(
        {
            "keep_id": F.col("__link.keep_id"),
            "group_size": F.col("__link.group_size"),
            "kept": F.col(doc_id).eqNullSafe(F.col("__link.keep_id")),
            "text_sha256": F.lower(F.hex("__digest")),
        }
    ).drop("__key", "__digest", "__chain", "__link")


def drop_duplicates(docs: DataFrame, index_dir: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, the one that :func:`mark_duplicates` keeps, with the columns of ``docs``.

    Of repeated rows with one id, one stays. Rows meet the index by their id
    and text together, so the copies of a common text are spread over all tasks.
    """
    chains = index_texts(docs, index_dir, doc_id, text)
    stay = chains.select(F.explode("chain").alias("link")).select(F.col("link.keep_id").alias("__id"), F.col("link.digest").alias("__digest"))
    own = docs.withColumn("__digest", F.unhex(F.sha2(normalised(text), 256))).alias("own")
    same = F.col(f"own.{doc_id}").eqNullSafe(F.col("stay.__id")) & (F.col("own.__digest") == F.col("stay.__digest"))
    return own.join(stay.alias("stay"), same, "left_semi").dropDuplicates(["__digest"]).select(docs.columns)
