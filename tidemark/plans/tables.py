"""Keyed tables over the decoded logs and their changelogs.

* ``order_totals``: sum of ordered quantity per product, named after the
  product of the last order.
* ``latest_stock``: the stock record with the greatest ``checkedAt`` per
  product, ties to the later arrival, so a late older count never wins.
* ``latest_by_key``: log compaction: the last record per product wins and a
  tombstone deletes the product.
* ``fold_envelopes``: the tagged stock and order records folded per product
  into (last stock, last order).
* ``table_left_join``: latest stock left-joined to the order totals. Both
  tables come from one aggregate over the merged log, so the join costs no
  shuffle of its own.

Each ``*_changes`` function is the table's changelog: its row after every
input record, computed by the same measures with a running scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.projection import merge_streams, tag_order, tag_stock
from tidemark.operators.joins import latest
from tidemark.operators.keyed import SUM, Measure, running, summarize, total, total_of
from tidemark.plans import rules
from tidemark.sources.logs import merge_logs


def _valid(log: DataFrame) -> DataFrame:
    return log.where(F.col("key").isNotNull() & F.col("value").isNotNull())


# -- order totals ----------------------------------------------------------------


def _order_total_measures() -> list[Measure]:
    return [
        *total("ordered", F.col("value.quantity")),
        Measure("n_orders", SUM, F.lit(1).cast("long")),
        latest("last", F.col("value.product"), [F.col("seq")]),
    ]


def order_totals(order_log: DataFrame) -> DataFrame:
    """key, product, quantity, n_orders per product over all orders."""
    t = summarize(_valid(order_log), "key", _order_total_measures())
    return t.select("key", F.col("last.v").alias("product"), total_of("ordered").alias("quantity"), "n_orders")


def order_totals_changes(order_log: DataFrame, **scan_options) -> DataFrame:
    """seq, key, product, quantity, n_orders: the running total after each order."""
    t = running(_valid(order_log), "key", "seq", _order_total_measures()[:-1], **scan_options)
    return t.select("seq", "key", F.col("value.product").alias("product"), total_of("ordered").alias("quantity"), "n_orders")


# -- latest stock ----------------------------------------------------------------


def _latest_stock_measure() -> Measure:
    return latest("best", F.col("value"), [F.col("value.checkedAt"), F.col("seq")])


def latest_stock(stock_log: DataFrame) -> DataFrame:
    """key, seq, product, checked_at, quantity of the most recently checked count."""
    t = summarize(_valid(stock_log), "key", [_latest_stock_measure()])
    return t.select(
        "key",
        F.col("best.o1").alias("seq"),
        F.col("best.v.product").alias("product"),
        F.col("best.v.checkedAt").alias("checked_at"),
        F.col("best.v.quantity").alias("quantity"),
    )


def latest_stock_changes(stock_log: DataFrame, **scan_options) -> DataFrame:
    """seq, key, stock_seq, product, checked_at, quantity after each stock record."""
    t = running(_valid(stock_log), "key", "seq", [_latest_stock_measure()], **scan_options)
    return t.select(
        "seq",
        "key",
        F.col("best.o1").alias("stock_seq"),
        F.col("best.v.product").alias("product"),
        F.col("best.v.checkedAt").alias("checked_at"),
        F.col("best.v.quantity").alias("quantity"),
    )


# -- log compaction --------------------------------------------------------------


def latest_by_key(log: DataFrame) -> DataFrame:
    """key, seq and the value's fields of each product's last record, unless it is a tombstone."""
    t = summarize(log.where(F.col("key").isNotNull()), "key", [latest("last", F.col("value"), [F.col("seq")])])
    fields = [f.name for f in log.schema["value"].dataType.fields]
    names = {"checkedAt": "checked_at"}
    return t.where(F.col("last.v").isNotNull()).select(
        "key",
        F.col("last.o0").alias("seq"),
        *[F.col(f"last.v.{f}").alias(names.get(f, f)) for f in fields],
    )


# -- envelopes -------------------------------------------------------------------


def merged_envelopes(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """seq, key, stock, order: both logs tagged and merged, tombstones and null keys dropped."""
    return merge_streams(tag_stock(stock_log), tag_order(order_log))


def fold_envelopes(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """key, stock, order: the last stock and the last order per product."""
    t = summarize(merged_envelopes(stock_log, order_log), "key", rules.merged())
    return t.select("key", F.col("s.v").alias("stock"), F.col("o.v").alias("order"))


def fold_envelopes_changes(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """seq, key, stock, order: the folded state after each envelope."""
    t = running(merged_envelopes(stock_log, order_log), "key", "seq", rules.merged(), **scan_options)
    return t.select("seq", "key", F.col("s.v").alias("stock"), F.col("o.v").alias("order"))


# -- table-table left join -------------------------------------------------------


def table_left_join(stock_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """latest_stock left-joined to order_totals, as one aggregate over the merged log."""
    log = merge_logs(stock_log, order_log, keep_tombstones=False)
    measures = rules.cumulative() + [
        latest("last_order", F.col("order.product"), [F.col("seq")], F.col("order").isNotNull())
    ]
    t = summarize(log, "key", measures)
    return t.where(F.col("best").isNotNull()).select(
        "key",
        F.col("best.o1").alias("stock_seq"),
        F.col("best.v.product").alias("stock_product"),
        F.col("best.v.checkedAt").alias("checked_at"),
        F.col("best.v.quantity").alias("stock_quantity"),
        F.col("last_order.v").alias("order_product"),
        total_of("ordered").alias("order_quantity"),
    )


# -- reference SQL (DuckDB, over views stock_log and order_log) -------------------

TAG_STOCK_SQL = """
SELECT seq, key, value AS stock, CAST(NULL AS STRUCT(product VARCHAR, quantity DOUBLE)) AS "order"
FROM stock_log WHERE key IS NOT NULL AND value IS NOT NULL
"""

TAG_ORDER_SQL = """
SELECT seq, key, CAST(NULL AS STRUCT(product VARCHAR, checkedAt TIMESTAMPTZ, quantity DOUBLE)) AS stock,
       value AS "order"
FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL
"""

MERGE_STREAMS_SQL = f"{TAG_STOCK_SQL} UNION ALL {TAG_ORDER_SQL}"

ORDER_TOTALS_SQL = """
SELECT key, arg_max(value.product, seq) AS product, sum(value.quantity) AS quantity, count(*) AS n_orders
FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

ORDER_TOTALS_CHANGES_SQL = """
SELECT seq, key, value.product AS product,
       sum(value.quantity) OVER w AS quantity, count(*) OVER w AS n_orders
FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATEST_STOCK_SQL = """
SELECT key, seq, value.product AS product, value.checkedAt AS checked_at, value.quantity AS quantity
FROM stock_log WHERE key IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY value.checkedAt DESC, seq DESC) = 1
"""

LATEST_STOCK_CHANGES_SQL = """
WITH t AS (SELECT seq, key,
                  max({'c': value.checkedAt, 's': seq, 'p': value.product, 'q': value.quantity}) OVER w AS b
           FROM stock_log WHERE key IS NOT NULL AND value IS NOT NULL
           WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, b.s AS stock_seq, b.p AS product, b.c AS checked_at, b.q AS quantity FROM t
"""

LATEST_BY_KEY_STOCK_SQL = """
SELECT key, seq, value.product AS product, value.checkedAt AS checked_at, value.quantity AS quantity
FROM (SELECT * FROM stock_log WHERE key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
WHERE value IS NOT NULL
"""

LATEST_BY_KEY_ORDERS_SQL = """
SELECT key, seq, value.product AS product, value.quantity AS quantity
FROM (SELECT * FROM order_log WHERE key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
WHERE value IS NOT NULL
"""

FOLD_ENVELOPES_SQL = f"""
WITH m AS ({MERGE_STREAMS_SQL})
SELECT key, arg_max(stock, seq) FILTER (WHERE stock IS NOT NULL) AS stock,
       arg_max("order", seq) FILTER (WHERE "order" IS NOT NULL) AS "order"
FROM m GROUP BY key
"""

FOLD_ENVELOPES_CHANGES_SQL = f"""
WITH m AS ({MERGE_STREAMS_SQL}),
     t AS (SELECT seq, key,
                  max(CASE WHEN stock IS NOT NULL THEN {{'s': seq, 'v': stock}} END) OVER w AS s,
                  max(CASE WHEN "order" IS NOT NULL THEN {{'s': seq, 'v': "order"}} END) OVER w AS o
           FROM m WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, s.v AS stock, o.v AS "order" FROM t
"""

TABLE_LEFT_JOIN_SQL = f"""
WITH s AS ({LATEST_STOCK_SQL}), o AS ({ORDER_TOTALS_SQL})
SELECT s.key, s.seq AS stock_seq, s.product AS stock_product, s.checked_at, s.quantity AS stock_quantity,
       o.product AS order_product, o.quantity AS order_quantity
FROM s LEFT JOIN o ON o.key = s.key
"""
