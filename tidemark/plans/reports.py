"""Data-quality and business reports over the decoded logs.

* ``key_product_mismatch``: records whose value names another product than
  their key; every join matches on the key and takes the product from the
  value, so these rows are silently accepted.
* ``unmatched_products``: products seen on one side only.
* ``late_stock_counts``: stock counts checked before a count that had
  already arrived; the cumulative rule ignores them, last-arrival rules apply
  them.
* ``oversold_products``: products whose cumulative projection is negative.
* ``atp_variant_comparison``: the three rules side by side per product.
* ``atp_low_water_mark``: the lowest cumulative projection each product has
  reached after any record, and the first arrival at which it did: how close
  to (or how far past) a stock-out the product has been.
* ``atp_symmetric_distinct_changes``: the symmetric changelog without
  consecutive repeats of a product's projection, what a downstream table
  needs to apply.
* ``stockout_episodes``: how often each product's symmetric projection fell
  from positive to zero or below, when first and last, and whether it is out
  now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.operators.keyed import MAX, SUM, Measure, plan_ranges, running, summarize, total_of
from tidemark.plans import rules
from tidemark.operators.joins import latest
from tidemark.plans.atp import (
    ATP_CUMULATIVE_CHANGES_SQL,
    ATP_CUMULATIVE_SQL,
    ATP_MERGED_SQL,
    ATP_SYMMETRIC_CHANGES_SQL,
    ATP_SYMMETRIC_SQL,
    atp_cumulative,
    atp_cumulative_changes,
    atp_symmetric_changes,
)
from tidemark.sources.logs import merge_logs


def key_product_mismatch(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """seq, side, key, product for records whose value.product differs from the key (exact compare)."""

    def side(log: DataFrame, name: str) -> DataFrame:
        return log.where(
            F.col("key").isNotNull() & F.col("value").isNotNull() & (F.col("value.product") != F.col("key"))
        ).select("seq", F.lit(name).alias("side"), "key", F.col("value.product").alias("product"))

    return side(stock_log, S.SIDE_STOCK).unionByName(side(order_log, S.SIDE_ORDER))


def unmatched_products(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """key, side, n_records for products with valid records in exactly one log."""
    log = merge_logs(stock_log, order_log, keep_tombstones=False)
    t = summarize(
        log,
        "key",
        [
            Measure("n_stock", SUM, F.when(F.col("side") == S.SIDE_STOCK, F.lit(1).cast("long"))),
            Measure("n_order", SUM, F.when(F.col("side") == S.SIDE_ORDER, F.lit(1).cast("long"))),
        ],
    )
    return t.where(F.col("n_stock").isNull() | F.col("n_order").isNull()).select(
        "key",
        F.when(F.col("n_order").isNull(), F.lit(S.SIDE_STOCK)).otherwise(F.lit(S.SIDE_ORDER)).alias("side"),
        F.coalesce("n_stock", "n_order").alias("n_records"),
    )


def late_stock_counts(stock_log: DataFrame, **scan_options) -> DataFrame:
    """seq, key, checked_at, newest_checked_at, behind_ms of counts older than an earlier arrival."""
    valid = stock_log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    t = running(
        valid, "key", "seq", [Measure("newest", MAX, F.col("value.checkedAt"))], inclusive=False, **scan_options
    )
    return t.where(F.col("value.checkedAt") < F.col("newest")).select(
        "seq",
        "key",
        F.col("value.checkedAt").alias("checked_at"),
        F.col("newest").alias("newest_checked_at"),
        (F.unix_millis(F.col("newest")) - F.unix_millis(F.col("value.checkedAt"))).alias("behind_ms"),
    )


def oversold_products(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Rows of atp_cumulative with a negative quantity."""
    return atp_cumulative(stock_log, order_log).where(F.col("quantity") < 0)


def atp_low_water_mark(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """key, low_quantity, low_seq, current_quantity, n_changes per product with a projection.

    ``low_quantity`` is the minimum of the cumulative projection over all of
    the product's changes and ``low_seq`` the first seq at which it was
    reached; ``current_quantity`` is the final projection. One aggregate over
    the changelog, so hot products combine partially like any other key.
    """
    ch = atp_cumulative_changes(stock_log, order_log, **scan_options)
    low = F.min(F.struct(F.col("quantity").alias("q"), F.col("seq").alias("s")))
    t = ch.groupBy("key").agg(
        low.alias("low"),
        F.max_by("quantity", "seq").alias("current_quantity"),
        F.count(F.lit(1)).alias("n_changes"),
    )
    return t.select(
        "key", F.col("low.q").alias("low_quantity"), F.col("low.s").alias("low_seq"), "current_quantity", "n_changes"
    )


def _changes_with_previous(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """Symmetric changes with ``prev``: the key's previous row's (product, quantity), or null.

    The hot keys and ranges of the logs serve both scans, so the changes are
    computed once, and those of keys that stay whole are not moved again.
    """
    ranges = plan_ranges(merge_logs(stock_log, order_log), "key", F.col("seq"), **scan_options)
    changes = atp_symmetric_changes(stock_log, order_log, ranges=ranges)
    previous = latest("prev", F.struct("product", "quantity"), [F.col("seq")])
    return running(changes, "key", "seq", [previous], inclusive=False, ranges=ranges).withColumn("prev", F.col("prev.v"))


def atp_symmetric_distinct_changes(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """seq, key, product, quantity of symmetric changes that differ from the key's previous change."""
    ch = _changes_with_previous(stock_log, order_log, **scan_options)
    changed = F.col("prev").isNull() | (F.col("prev") != F.struct("product", "quantity"))
    return ch.where(changed).select("seq", "key", "product", "quantity")


def stockout_episodes(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """key, n_stockouts, first_stockout_seq, last_stockout_seq, out_now for products that ran out.

    A stock-out starts at a symmetric change with quantity <= 0 whose previous
    change (if any) was positive.
    """
    ch = _changes_with_previous(stock_log, order_log, **scan_options)
    start = (F.col("quantity") <= 0) & (F.col("prev").isNull() | (F.col("prev.quantity") > 0))
    t = ch.groupBy("key").agg(
        F.sum(F.when(start, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("n_stockouts"),
        F.min(F.when(start, F.col("seq"))).alias("first_stockout_seq"),
        F.max(F.when(start, F.col("seq"))).alias("last_stockout_seq"),
        (F.max_by("quantity", "seq") <= 0).alias("out_now"),
    )
    return t.where(F.col("n_stockouts") > 0)


def _close(a, b):
    return (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))) | (a == b)


def atp_variant_comparison(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """key, cumulative, merged, symmetric, agree: the three rules in one aggregate.

    The cumulative and merged rules skip tombstones; the symmetric one lets
    them delete. The measures are adapted so that one pass over the merged
    log (tombstones kept) computes all three.
    """
    log = merge_logs(stock_log, order_log, keep_tombstones=True)
    cum = rules.cumulative()
    mer = [Measure(f"m_{m.name}", m.kind, m.expr) for m in rules.merged()]
    sym = [Measure(f"y_{m.name}", m.kind, m.expr) for m in rules.symmetric()]
    t = summarize(log, "key", cum + mer + sym)
    out = t.select(
        "key",
        F.when(F.col("best").isNotNull(), F.col("best.v.quantity") - F.coalesce(total_of("ordered"), F.lit(0.0))).alias(
            "cumulative"
        ),
        F.when(F.col("m_s").isNotNull(), F.col("m_s.v.quantity") - F.coalesce("m_o.v.quantity", F.lit(0.0))).alias(
            "merged"
        ),
        F.when(F.col("y_s.v").isNotNull(), F.col("y_s.v.quantity") - F.coalesce("y_o.v.quantity", F.lit(0.0))).alias(
            "symmetric"
        ),
    )
    c, m, s = F.col("cumulative"), F.col("merged"), F.col("symmetric")
    agree = F.coalesce(c.isNotNull() & m.isNotNull() & s.isNotNull() & _close(c, m) & _close(m, s), F.lit(False))
    return out.where(c.isNotNull() | m.isNotNull() | s.isNotNull()).withColumn("agree", agree)


# -- reference SQL (DuckDB, over views stock_log and order_log) -------------------

KEY_PRODUCT_MISMATCH_SQL = """
SELECT seq, 'stock' AS side, key, value.product AS product FROM stock_log
WHERE key IS NOT NULL AND value IS NOT NULL AND value.product <> key
UNION ALL
SELECT seq, 'order', key, value.product FROM order_log
WHERE key IS NOT NULL AND value IS NOT NULL AND value.product <> key
"""

UNMATCHED_PRODUCTS_SQL = """
WITH s AS (SELECT key, count(*) AS n FROM stock_log WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key),
     o AS (SELECT key, count(*) AS n FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key)
SELECT coalesce(s.key, o.key) AS key, CASE WHEN o.key IS NULL THEN 'stock' ELSE 'order' END AS side,
       coalesce(s.n, o.n) AS n_records
FROM s FULL JOIN o ON s.key = o.key WHERE s.key IS NULL OR o.key IS NULL
"""

LATE_STOCK_COUNTS_SQL = """
WITH t AS (SELECT seq, key, value.checkedAt AS checked_at,
                  max(value.checkedAt) OVER (PARTITION BY key ORDER BY seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM stock_log WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT seq, key, checked_at, newest AS newest_checked_at,
       epoch_ms(newest) - epoch_ms(checked_at) AS behind_ms
FROM t WHERE checked_at < newest
"""

OVERSOLD_PRODUCTS_SQL = f"SELECT * FROM ({ATP_CUMULATIVE_SQL}) WHERE quantity < 0"

ATP_VARIANT_COMPARISON_SQL = f"""
WITH c AS ({ATP_CUMULATIVE_SQL}), m AS ({ATP_MERGED_SQL}), s AS ({ATP_SYMMETRIC_SQL}),
     k AS (SELECT key FROM c UNION SELECT key FROM m UNION SELECT key FROM s)
SELECT k.key, c.quantity AS cumulative, m.quantity AS merged, s.quantity AS symmetric,
       coalesce(c.quantity IS NOT NULL AND m.quantity IS NOT NULL AND s.quantity IS NOT NULL
                AND abs(c.quantity - m.quantity) <= 1e-9 * greatest(abs(c.quantity), abs(m.quantity))
                AND abs(m.quantity - s.quantity) <= 1e-9 * greatest(abs(m.quantity), abs(s.quantity)), false) AS agree
FROM k LEFT JOIN c ON c.key = k.key LEFT JOIN m ON m.key = k.key LEFT JOIN s ON s.key = k.key
"""

ATP_LOW_WATER_MARK_SQL = f"""
SELECT key, min(quantity) AS low_quantity, arg_min(seq, {{'q': quantity, 's': seq}}) AS low_seq,
       arg_max(quantity, seq) AS current_quantity, count(*) AS n_changes
FROM ({ATP_CUMULATIVE_CHANGES_SQL}) GROUP BY key
"""

_SYMMETRIC_CHANGES_WITH_PREVIOUS_SQL = f"""
SELECT *, lag(product) OVER w AS prev_product, lag(quantity) OVER w AS prev_quantity,
       row_number() OVER w AS n
FROM ({ATP_SYMMETRIC_CHANGES_SQL}) WINDOW w AS (PARTITION BY key ORDER BY seq)
"""

ATP_SYMMETRIC_DISTINCT_CHANGES_SQL = f"""
SELECT seq, key, product, quantity FROM ({_SYMMETRIC_CHANGES_WITH_PREVIOUS_SQL})
WHERE n = 1 OR prev_product <> product OR prev_quantity <> quantity
"""

STOCKOUT_EPISODES_SQL = f"""
WITH t AS (SELECT *, quantity <= 0 AND (n = 1 OR prev_quantity > 0) AS start
           FROM ({_SYMMETRIC_CHANGES_WITH_PREVIOUS_SQL}))
SELECT key, sum(CASE WHEN start THEN 1 ELSE 0 END) AS n_stockouts,
       min(CASE WHEN start THEN seq END) AS first_stockout_seq,
       max(CASE WHEN start THEN seq END) AS last_stockout_seq,
       arg_max(quantity, seq) <= 0 AS out_now
FROM t GROUP BY key HAVING sum(CASE WHEN start THEN 1 ELSE 0 END) > 0
"""
