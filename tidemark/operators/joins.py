"""Latest-value joins of two keyed logs.

Both inputs are logs with key column(s), an arrival order and a nullable
``value`` (null deletes). Neither join pairs all matching rows the way an
equi-join does: each record meets only the *current* value of the other
side, which is what a per-key state store would hold.

* ``symmetric_join``: every record of either side updates its side's current
  value (a null removes it) and is paired with the other side's current
  value; one output per input record. The join type (inner, left, right,
  outer, unfiltered) or a caller's joiner picks which pairs to emit.
* ``lookup_latest``: the half join. Each record of the probing side is paired
  with the other side's value current at its arrival, an as-of join on
  arrival order. Two half joins, one per direction, united give the
  symmetric join.

Both run as one merged log and one running scan (``operators.keyed``), so the
data is shuffled once on (key, arrival range) and hot keys are split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed import MAX, Measure, running

JOIN_TYPES = ("all", "inner", "left", "right", "outer")


def latest(name: str, value: Column, order_by: Sequence[Column], when: Column | None = None) -> Measure:
    """Measure holding the value of the greatest ``order_by`` among rows where ``when`` holds.

    The state is ``struct(o0, o1, ..., v)``; read the value as ``col(name).v``.
    The struct is non-null for a qualifying row even when ``value`` is null,
    so a tombstone wins over earlier values instead of being skipped.
    """
    s = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_by)], value.alias("v"))
    return Measure(name, MAX, s if when is None else F.when(when, s))


def merge_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    left_name: str,
    right_name: str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One log of both sides: keys, order, ``side``, ``<left_name>``, ``<right_name>`` (+ ``extra``).

    Rows with a null key are dropped; ``side`` holds ``left_name`` or ``right_name``.
    """
    lt = left.schema["value"].dataType
    rt = right.schema["value"].dataType
    key_ok_l = F.lit(True)
    key_ok_r = F.lit(True)
    for k in keys:
        key_ok_l = key_ok_l & F.col(k).isNotNull()
        key_ok_r = key_ok_r & F.col(k).isNotNull()
    lsel = left.where(key_ok_l).select(
        *keys, *order, *extra, F.lit(left_name).alias("side"), F.col("value").alias(left_name),
        F.lit(None).cast(rt).alias(right_name),
    )
    rsel = right.where(key_ok_r).select(
        *keys, *order, *extra, F.lit(right_name).alias("side"), F.lit(None).cast(lt).alias(left_name),
        F.col("value").alias(right_name),
    )
    return lsel.unionByName(rsel)


def symmetric_join_merged(
    merged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    left_name: str,
    right_name: str,
    how: str = "all",
    **scan_options,
) -> DataFrame:
    """``symmetric_join`` over an already merged log (see ``merge_sides``).

    Returns every column of ``merged`` with ``left_name`` / ``right_name``
    replaced by the two sides' current values just after each row.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}")
    ocols = [F.col(c) for c in order]
    side = F.col("side")
    state = running(
        merged,
        keys,
        order,
        [
            latest("__l", F.col(left_name), ocols, side == F.lit(left_name)),
            latest("__r", F.col(right_name), ocols, side == F.lit(right_name)),
        ],
        **scan_options,
    )
    out = state.select(
        *[F.col(c) for c in merged.columns if c not in (left_name, right_name)],
        F.col("__l.v").alias(left_name),
        F.col("__r.v").alias(right_name),
    )
    lcur, rcur = F.col(left_name).isNotNull(), F.col(right_name).isNotNull()
    if how == "inner":
        out = out.where(lcur & rcur)
    elif how == "left":
        out = out.where(lcur)
    elif how == "right":
        out = out.where(rcur)
    elif how == "outer":
        out = out.where(lcur | rcur)
    return out


def symmetric_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    *,
    left_name: str = "left",
    right_name: str = "right",
    how: str = "all",
    **scan_options,
) -> DataFrame:
    """Symmetric latest-value join of two logs with a nullable ``value`` column.

    Output: keys, order, ``side``, ``<left_name>``, ``<right_name>``: one row
    per input record with a non-null key, filtered by ``how``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    merged = merge_sides(left, right, keys, order, left_name, right_name)
    return symmetric_join_merged(merged, keys, order, left_name, right_name, how, **scan_options)


def join_with(
    joined: DataFrame,
    joiner: Callable[[Column, Column], Column],
    left_name: str,
    right_name: str,
    result_name: str = "result",
) -> DataFrame:
    """Apply a caller's joiner to the pairs of a symmetric join; a null result emits nothing.

    ``joiner(left, right)`` receives the two current values (either may be
    null) and returns a column, usually a struct. It can be any Column
    expression, including a ``pandas_udf``.
    """
    keep = [c for c in joined.columns if c not in (left_name, right_name)]
    out = joined.select(*keep, joiner(F.col(left_name), F.col(right_name)).alias(result_name))
    return out.where(F.col(result_name).isNotNull())


def lookup_latest(
    probe: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    *,
    probe_name: str,
    other_name: str,
    **scan_options,
) -> DataFrame:
    """Half join: each ``probe`` record with the ``other`` value current at its arrival.

    Output: keys, order, ``side`` (= ``probe_name``), ``<probe_name>`` (the
    record's own value) and ``<other_name>`` (null when the other side has
    no current value). Records of ``other`` only update the state.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    merged = merge_sides(probe, other, keys, order, probe_name, other_name)
    ocols = [F.col(c) for c in order]
    state = running(
        merged,
        keys,
        order,
        [latest("__o", F.col(other_name), ocols, F.col("side") == F.lit(other_name))],
        **scan_options,
    )
    return state.where(F.col("side") == F.lit(probe_name)).select(
        *keys, *order, "side", F.col(probe_name), F.col("__o.v").alias(other_name)
    )
