"""Live stock position of each product: what the warehouses can promise and what lies on the stores' shelves.

Two queries follow each other. The first holds the current units of each store
and product, and writes what each change adds to the product's total. The
second reads these changes as a stream of their own, beside the stock counts
and orders, and aggregates them per product. So a replaced or deleted shelf no
longer counts, and no task has to hold all stores of a product.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark import schemas as S
from tidemark.operators.keyed import SUM, Measure, summarize
from tidemark.plans import rules
from tidemark.session import new_run_dir
from tidemark.shipping import ship_by_value
from tidemark.sources import topics as T
from tidemark.sources.catalog import ORDER_RECORDS, STOCK_RECORDS, table_glob
from tidemark.streaming import shelf as SH
from tidemark.streaming.jobs import run_append, run_updates, stage, stage_topics
from tidemark.streaming.running import STATE_GROUPS
from tidemark.streaming.sinks import DELETED_COLUMN

ship_by_value(__name__)

# Units are whole numbers of up to 64 bits. As text and decimals they stay exact, also in sums and differences.
UNITS = "decimal(38,0)"


def replace_units(group: tuple, chunks, state):
    """What a micro-batch adds to the number of stores and units of products, by the last record of each store.

    One call handles a group of stores' products, since a call costs far more than a product.
    """
    held = {(product, store): units for product, store, units in json.loads(state.get[0])} if state.exists else {}
    last: dict[tuple, tuple] = {}
    for chunk in chunks:
        columns = [chunk[c].tolist() for c in ("product", "store", "at", "partition", "offset", "units")]
        for product, store, *place, units in zip(*columns):
            if (product, store) not in last or place > last[product, store][0]:
                last[product, store] = place, units
    changes = []
    for place, (_, new) in last.items():
        old = held.pop(place, None)
        if new is not None:
            held[place] = new
        if new != old:
            changes.append([place[0], (new is not None) - (old is not None), str(int(new or 0) - int(old or 0))])
    if held:
        state.update((json.dumps([[*place, units] for place, units in held.items()]),))
    elif state.exists:
        state.remove()
    if changes:
        yield pd.DataFrame(changes, columns=["key", "stores", "units"])


def shelf_changes(shelf_records: DataFrame) -> DataFrame:
    """key (product), stores, units: what to add to each product's totals after each micro-batch of a stream."""
    units = SH.typed_log(shelf_records, SH.SHELF).select(
        "product", "store", T.arrival_position().alias("at"), "partition", "offset", F.col("value.units").cast("string").alias("units")
    )
    grouped = units.withColumn("group", F.pmod(F.xxhash64("product", "store"), F.lit(STATE_GROUPS)))
    return grouped.groupBy("group").applyInPandasWithState(
        replace_units, "key string, stores long, units string", "held string", "append", GroupStateTimeout.NoTimeout
    )


def position_updates(log: DataFrame, changes: DataFrame) -> DataFrame:
    """The position of each product with new records or :func:`shelf_changes`, marked as deleted where nothing is current.

    ``log`` is the merged log of stock counts and orders.
    """
    log = log.unionByName(changes, allowMissingColumns=True)
    sums = [Measure("n", SUM, F.col("stores")), Measure("u", SUM, F.col("units").cast(UNITS))]
    state = summarize(log, "key", [*rules.symmetric(S.ARRIVAL_ORDER), *sums])
    stores, units = F.coalesce("n", F.lit(0)), F.coalesce(F.col("u").cast("double"), F.lit(0.0))
    available = rules.last_values_projection()["quantity"]
    return state.select(
        F.col("key").alias("product"), available.alias("available"), stores.alias("stores"), units.alias("shelf_units"),
        (F.coalesce(available, F.lit(0.0)) + units).alias("total"), (F.col("s.v").isNull() & (stores == 0)).alias(DELETED_COLUMN),
    )


def run_position(spark: SparkSession, stock_path: str, order_path: str, shelf_path: str, work_dir: str, **options) -> DataFrame:
    """One row per product with a current stock count or shelf; call again with the same ``work_dir`` to resume.

    Micro-batches must follow the arrival order. Malformed and null-key
    records take no part, and landed copies count once.
    """
    stock, orders, shelves = (T.read_records_stream(spark, path, **options) for path in (stock_path, order_path, shelf_path))
    shelf_dir = f"{work_dir}/shelves"
    run_append(SH.malformed(shelves, SH.SHELF), shelf_dir, spark, "quarantine")
    changes = stage(shelf_changes(shelves), shelf_dir, spark, "changes")
    log = T.merged_decoded(stage_topics(spark, stock, orders, work_dir))
    rows = run_updates(position_updates(log, changes), f"{work_dir}/position", "product", spark)
    return rows.select("product", "available", "stores", "shelf_units", "total")


def stream_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """The position of all products of the folder's topics."""
    paths = [table_glob(folder, name) for name in (STOCK_RECORDS, ORDER_RECORDS, "shelf_records")]
    return run_position(spark, *paths, new_run_dir(spark, "stream_stock_position"))
