"""Available-to-promise over the decoded stock and order logs.

Three rules (see ``plans.rules``), each in three forms: the snapshot (one
row per product after all input), the changes (the projection after each
input record) and, in ``tidemark.streaming``, the incremental stream. Every
function takes the two logs as DataFrames and returns a DataFrame; no data
passes through the driver.

The snapshots are one ``groupBy`` over the merged log, so stock and orders
share a single shuffle with map-side combining. The changes are one running
scan (``operators.keyed.running``) that splits hot products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed import running, summarize
from tidemark.plans import rules
from tidemark.sources.logs import merge_logs


def project_state(state: DataFrame, projection: Column, *lead: str) -> DataFrame:
    """Lead columns, key, product, quantity of each state row that has a projection."""
    return (
        state.select(*lead, "key", projection.alias("p"))
        .where(F.col("p").isNotNull())
        .select(*lead, "key", F.col("p.product").alias("product"), F.col("p.quantity").alias("quantity"))
    )


def _upto(log: DataFrame, as_of_seq: int | Column | None) -> DataFrame:
    if as_of_seq is None:
        return log
    bound = as_of_seq if isinstance(as_of_seq, Column) else F.lit(as_of_seq).cast("long")
    return log.where(F.col("seq") <= bound)


# -- cumulative: most recently checked stock minus the sum of all orders ----------


def atp_cumulative(stock_log: DataFrame, order_log: DataFrame, as_of_seq: int | Column | None = None) -> DataFrame:
    """key, product, quantity per product with a stock count; optionally as of a seq."""
    log = merge_logs(_upto(stock_log, as_of_seq), _upto(order_log, as_of_seq), keep_tombstones=False)
    return project_state(summarize(log, "key", rules.cumulative()), rules.cumulative_projection())


def atp_cumulative_changes(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    """seq, key, product, quantity after each record, once the product has a stock count."""
    log = merge_logs(stock_log, order_log, keep_tombstones=False)
    state = running(log, "key", "seq", rules.cumulative(), **scan_options)
    return project_state(state, rules.cumulative_projection(), "seq")


# -- merged: last arrived stock minus last arrived order --------------------------


def atp_merged(stock_log: DataFrame, order_log: DataFrame, as_of_seq: int | Column | None = None) -> DataFrame:
    log = merge_logs(_upto(stock_log, as_of_seq), _upto(order_log, as_of_seq), keep_tombstones=False)
    return project_state(summarize(log, "key", rules.merged()), rules.last_values_projection())


def atp_merged_changes(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    log = merge_logs(stock_log, order_log, keep_tombstones=False)
    state = running(log, "key", "seq", rules.merged(), **scan_options)
    return project_state(state, rules.last_values_projection(), "seq")


# -- symmetric: current stock minus current order, tombstones delete --------------


def atp_symmetric(stock_log: DataFrame, order_log: DataFrame, as_of_seq: int | Column | None = None) -> DataFrame:
    log = merge_logs(_upto(stock_log, as_of_seq), _upto(order_log, as_of_seq), keep_tombstones=True)
    return project_state(summarize(log, "key", rules.symmetric()), rules.last_values_projection())


def atp_symmetric_changes(stock_log: DataFrame, order_log: DataFrame, **scan_options) -> DataFrame:
    log = merge_logs(stock_log, order_log, keep_tombstones=True)
    state = running(log, "key", "seq", rules.symmetric(), **scan_options)
    return project_state(state, rules.last_values_projection(), "seq")


# -- reference SQL (DuckDB, over views stock_log and order_log) -------------------

_MERGED_LOG_SQL = """
  SELECT seq, key, 'stock' AS side, value.checkedAt AS checked, value.product AS product,
         value.quantity AS quantity
  FROM stock_log WHERE key IS NOT NULL AND value IS NOT NULL
  UNION ALL
  SELECT seq, key, 'order', NULL, value.product, value.quantity
  FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL
"""

ATP_CUMULATIVE_SQL = """
WITH s AS (SELECT key, value.product AS product, value.quantity AS quantity FROM stock_log
           WHERE key IS NOT NULL AND value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY value.checkedAt DESC, seq DESC) = 1),
     o AS (SELECT key, sum(value.quantity) AS quantity FROM order_log
           WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key)
SELECT s.key, s.product, s.quantity - coalesce(o.quantity, 0) AS quantity
FROM s LEFT JOIN o ON o.key = s.key
"""

ATP_CUMULATIVE_CHANGES_SQL = f"""
WITH m AS ({_MERGED_LOG_SQL}),
     t AS (SELECT seq, key,
                  max(CASE WHEN side = 'stock' THEN {{'c': checked, 's': seq, 'p': product, 'q': quantity}} END)
                      OVER w AS best,
                  sum(CASE WHEN side = 'order' THEN quantity END) OVER w AS ordered
           FROM m WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, best.p AS product, best.q - coalesce(ordered, 0) AS quantity FROM t WHERE best IS NOT NULL
"""

ATP_MERGED_SQL = """
WITH s AS (SELECT key, value.product AS product, value.quantity AS quantity FROM stock_log
           WHERE key IS NOT NULL AND value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
     o AS (SELECT key, value.quantity AS quantity FROM order_log
           WHERE key IS NOT NULL AND value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT s.key, s.product, s.quantity - coalesce(o.quantity, 0) AS quantity
FROM s LEFT JOIN o ON o.key = s.key
"""

ATP_MERGED_CHANGES_SQL = f"""
WITH m AS ({_MERGED_LOG_SQL}),
     t AS (SELECT seq, key,
                  max(CASE WHEN side = 'stock' THEN {{'s': seq, 'p': product, 'q': quantity}} END) OVER w AS st,
                  max(CASE WHEN side = 'order' THEN {{'s': seq, 'q': quantity}} END) OVER w AS od
           FROM m WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, st.p AS product, st.q - coalesce(od.q, 0) AS quantity FROM t WHERE st IS NOT NULL
"""

ATP_SYMMETRIC_SQL = """
WITH s AS (SELECT key, value FROM stock_log WHERE key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
     o AS (SELECT key, value FROM order_log WHERE key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT s.key, s.value.product AS product, s.value.quantity - coalesce(o.value.quantity, 0) AS quantity
FROM s LEFT JOIN o ON o.key = s.key WHERE s.value IS NOT NULL
"""

# Symmetric latest-value join of the two logs: the current value of each side after every record.
SYMMETRIC_JOIN_SQL = """
WITH m AS (SELECT seq, key, 'stock' AS side FROM stock_log WHERE key IS NOT NULL
           UNION ALL SELECT seq, key, 'order' FROM order_log WHERE key IS NOT NULL),
     t AS (SELECT seq, key, side,
                  max(CASE WHEN side = 'stock' THEN seq END) OVER w AS stock_seq,
                  max(CASE WHEN side = 'order' THEN seq END) OVER w AS order_seq
           FROM m WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT t.seq, t.key, t.side, s.value AS stock, o.value AS "order"
FROM t LEFT JOIN stock_log s ON s.seq = t.stock_seq LEFT JOIN order_log o ON o.seq = t.order_seq
"""

ATP_SYMMETRIC_CHANGES_SQL = f"""
SELECT seq, key, stock.product AS product, stock.quantity - coalesce("order".quantity, 0) AS quantity
FROM ({SYMMETRIC_JOIN_SQL}) j WHERE stock IS NOT NULL
"""

# Midpoint of the arrival sequence of both logs, the default point in time of the as-of reports.
MID_SEQ_SQL = "(SELECT (min(seq) + max(seq)) // 2 FROM (SELECT seq FROM stock_log UNION ALL SELECT seq FROM order_log))"


def _as_of_sql(sql: str) -> str:
    """Rewrite a snapshot query so that both logs stop at the midpoint seq."""
    return (
        f"WITH stock_log AS (SELECT * FROM stock_log WHERE seq <= {MID_SEQ_SQL}), "
        f"order_log AS (SELECT * FROM order_log WHERE seq <= {MID_SEQ_SQL}) "
        f"SELECT * FROM ({sql})"
    )


ATP_CUMULATIVE_AS_OF_MID_SQL = _as_of_sql(ATP_CUMULATIVE_SQL)
ATP_MERGED_AS_OF_MID_SQL = _as_of_sql(ATP_MERGED_SQL)
ATP_SYMMETRIC_AS_OF_MID_SQL = _as_of_sql(ATP_SYMMETRIC_SQL)
