"""Repair of quarantined topic records whose meaning is certain, and what their replay corrects.

A producer that writes a number or a time as a JSON string makes a record that
cannot be decoded, though only one reading of it is possible. Such values are
written anew in the topic's encoding, under the record's old coordinates and
create time, so that a replay finds them at their old place. Everything else
stays in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.codec import encode_order, encode_stock, repair_order, repair_stock
from tidemark.plans import topics
from tidemark.sources import topics as T


def repaired_records(records: DataFrame, kind: str) -> DataFrame:
    """The undecodable records of one topic that could be repaired, once each, with Kafka's columns."""
    repair, encode = (repair_stock, encode_stock) if kind == T.STOCK else (repair_order, encode_order)
    broken = T.dedupe_landed(T.decode(records, kind).where(F.col("k.ok") & ~F.col("valid")))
    fixed = broken.withColumn("value", encode(repair(F.col("raw_value")))).where(F.col("value").isNotNull())
    return fixed.withColumn("key", F.col("raw_key")).select(*T.RECORD_COLUMNS)


def corrected_projections(decoded: DataFrame, repaired: DataFrame) -> DataFrame:
    """key, product, quantity, old_quantity, n_repaired: cumulative projections with the repaired records in their place.

    Both inputs are tables of ``sources.topics.decode_topics``. There is a row
    per product with a repaired record and a stock count; ``old_quantity`` is
    null where the product had no projection without the repaired records.
    """
    touched = repaired.groupBy("key").agg(F.count("*").alias("n_repaired"))
    before = decoded.where("valid").join(touched, "key", "semi").select(*repaired.columns)
    new = topics.atp_cumulative_topics(None, None, before.unionByName(repaired))
    old = topics.atp_cumulative_topics(None, None, before).select("key", F.col("quantity").alias("old_quantity"))
    return new.join(old, "key", "left").join(touched, "key").select("key", "product", "quantity", "old_quantity", "n_repaired")
