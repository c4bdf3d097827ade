"""A caller-supplied fold per key over its records in arrival order.

The fold is the escape hatch for state that the associative measures of
``operators.keyed`` cannot express. The caller gives:

* ``step(state, rows) -> state``: folds the next run of one key's records
  (a pandas DataFrame in arrival order) into the state, a dict of the
  ``state_schema`` fields. ``state`` is ``zero`` at the start of a key, or
  ``None`` when no ``zero`` is given (a reduce-style fold seeds itself from
  the first rows).
* optionally ``merge(earlier, later) -> state``: combines the states of two
  consecutive runs, so that ``step`` over ``xs + ys`` equals
  ``merge(step over xs, step over ys)``.

Execution never materialises a key's group: rows are hash-partitioned on
the key, sorted within partitions by key and arrival order, and folded as a
stream of Arrow batches by ``mapInPandas``, so a task holds one batch and
one state at a time. Without ``merge`` a key is folded by one task. With
``merge`` hot keys are cut into arrival ranges (``plan_ranges``) that are
folded in parallel, and the few range states per key are merged in order.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.keyed import DEFAULT_CHUNK_ROWS, Ranges, plan_ranges
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

# State rows that all keys of a stream share: Spark calls the merging function once for each, which costs far more than a key.
STATE_GROUPS = 1 << 14

State = dict
Step = Callable[[State | None, pd.DataFrame], State]
Merge = Callable[[State, State], State]


def _runs(pdf: pd.DataFrame, group_cols: list[str]):
    """Consecutive runs of equal group values in a sorted batch."""
    if pdf.empty:
        return
    g = pdf[group_cols]
    change = (g != g.shift()).any(axis=1).to_numpy()
    change[0] = True
    starts = change.nonzero()[0]
    values = zip(*[pdf[c].iloc[starts].tolist() for c in group_cols])
    for gkey, a, b in zip(values, starts, [*starts[1:], len(pdf)]):
        yield gkey, pdf.iloc[a:b]


def _fold_partitions(group_cols: list[str], step: Step, zero: State | None, out_fields: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        done: list[tuple] = []
        for pdf in batches:
            for gkey, rows in _runs(pdf, group_cols):
                if gkey != current:
                    if current is not None:
                        done.append(current + tuple(state.get(f) for f in out_fields))
                    current, state = gkey, (dict(zero) if zero is not None else None)
                state = step(state, rows.reset_index(drop=True))
            if done:
                yield pd.DataFrame(done, columns=group_cols + out_fields)
                done = []
        if current is not None:
            yield pd.DataFrame([current + tuple(state.get(f) for f in out_fields)], columns=group_cols + out_fields)

    return run


def keyed_fold(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    step: Step,
    state_schema: T.StructType,
    *,
    zero: State | None = None,
    merge: Merge | None = None,
    position: Column | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """One row per key: the key columns plus the fields of the final state.

    With ``merge``, a key with more than ``chunk_rows`` records is folded per
    arrival range (see ``plan_ranges``) and the states of its ranges are merged
    in arrival order. Without it each key is folded by
    one task, which streams through its records. ``position`` is a unique
    number along the arrival order, by default the first order column.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    fields = [f.name for f in state_schema.fields]
    key_fields = [df.schema[k] for k in keys]

    if merge is None:
        out_schema = T.StructType(key_fields + list(state_schema.fields))
        src = df.repartition(*keys).sortWithinPartitions(*keys, *order)
        return src.mapInPandas(_fold_partitions(keys, step, zero, fields), out_schema)

    pos = F.col(order[0]) if position is None else position
    ranged = plan_ranges(df, keys, pos, chunk_rows=chunk_rows).assign(df)
    group_cols = keys + ["__bucket"]
    part_schema = T.StructType(key_fields + [T.StructField("__bucket", T.IntegerType())] + list(state_schema.fields))
    src = ranged.repartition(*group_cols).sortWithinPartitions(*group_cols, *order)
    partial = src.mapInPandas(_fold_partitions(group_cols, step, zero, fields), part_schema)
    return (
        partial.repartition(*keys)
        .sortWithinPartitions(*group_cols)
        .mapInPandas(_merge_partitions(keys, merge, fields), T.StructType(key_fields + list(state_schema.fields)))
    )


def _merge_partitions(keys: list[str], merge: Merge, fields: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        done: list[tuple] = []
        for pdf in batches:
            for gkey, rows in _runs(pdf, keys):
                for _, r in rows.iterrows():
                    state = {f: r[f] for f in fields}
                    if gkey != current:
                        if current is not None:
                            done.append(current + tuple(acc.get(f) for f in fields))
                        current, acc = gkey, state
                    else:
                        acc = merge(acc, state)
            if done:
                yield pd.DataFrame(done, columns=keys + fields)
                done = []
        if current is not None:
            yield pd.DataFrame([current + tuple(acc.get(f) for f in fields)], columns=keys + fields)

    return run


def _stream_step(order: list[str], keys: list[str], step: Step, zero: State | None, schema: T.StructType):
    fields = [f.name for f in schema.fields]
    types = [f.dataType for f in schema.fields]

    def run(key: tuple, chunks, state):
        parts = list(chunks)
        rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        rows = rows.sort_values(order, kind="stable", ignore_index=True)
        if state.exists:
            current = dict(zip(fields, state.get))
        else:
            current = dict(zero) if zero is not None else None
        current = step(current, rows)
        state.update(tuple(_plain(current.get(f), t) for f, t in zip(fields, types)))
        yield pd.DataFrame([list(key) + [current.get(f) for f in fields]], columns=keys + fields)

    return run


def _plain(v, dtype: T.DataType):
    """A state value as the Python type of its field (pandas hands nullable longs over as floats)."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(v)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(v)
    if isinstance(dtype, T.BooleanType):
        return bool(v)
    return v.item() if hasattr(v, "item") else v


def _fold_share(group_cols: list[str], order: list[str], step: Step, zero: State | None, fields: list[str]):
    """Folds the arrival ranges that one task gets, each on its own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = [b for b in batches if len(b)]
        if share:
            rows = pd.concat(share, ignore_index=True).sort_values(group_cols + order, ignore_index=True)
            folded = []
            for gkey, run_rows in _runs(rows, group_cols):
                state = step(dict(zero) if zero is not None else None, run_rows.reset_index(drop=True))
                folded.append([*gkey, *[state.get(f) for f in fields]])
            yield pd.DataFrame(folded, columns=group_cols + fields)

    return run


def _merge_step(keys: list[str], merge: Merge, schema: T.StructType):
    """Merges the folded ranges of a micro-batch, in arrival order, into the stored states of a group of keys."""
    fields = [f.name for f in schema.fields]

    def run(group: tuple, chunks, state):
        held = pickle.loads(state.get[0]) if state.exists else {}
        changed: dict[tuple, dict] = {}
        ranges = pd.concat(list(chunks), ignore_index=True).sort_values("__range", ignore_index=True)
        places = zip(*[ranges[k].tolist() for k in keys])
        for key, row in zip(places, zip(*[ranges[f].tolist() for f in fields])):
            later = {f.name: _plain(v, f.dataType) for f, v in zip(schema.fields, row)}
            earlier = changed[key] if key in changed else dict(zip(fields, held[key])) if key in held else None
            changed[key] = later if earlier is None else merge(earlier, later)
        new = {key: tuple(_plain(s.get(f.name), f.dataType) for f in schema.fields) for key, s in changed.items()}
        state.update((pickle.dumps(held | new),))
        yield pd.DataFrame([[*key, *values] for key, values in new.items()], columns=keys + fields, dtype=object)

    return run


def keyed_fold_stream(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    step: Step,
    state_schema: T.StructType,
    *,
    zero: State | None = None,
    merge: Merge | None = None,
    position: Column | None = None,
    range_width: int | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """The fold on a stream: per-key state carried across micro-batches.

    Emits, in ``append`` mode, one row per key touched by a micro-batch with
    the key and its new state. Records must arrive in order across
    micro-batches (each batch later than the one before). State never expires.

    With ``merge`` and ``range_width``, the key's records of a micro-batch are
    folded per range of so many positions (``position`` is by default the
    first order column) and only the ranges' states meet. The ranges spread
    over all tasks, so each holds its even share of the micro-batch, even if
    one key has most of it. With ``ranges`` (see ``plan_ranges``) instead, only
    hot keys are cut and each other key is folded at once. Without either a
    task holds all of a key's records.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    state_fields = list(state_schema.fields)
    out_schema = T.StructType([df.schema[k] for k in keys] + state_fields)
    if merge is None or (range_width is None and ranges is None):
        return df.groupBy(*keys).applyInPandasWithState(
            _stream_step(order, keys, step, zero, state_schema), out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
        )
    names = [*keys, "__range"]
    if ranges is None:
        ranged = df.withColumn("__range", F.floor((F.col(order[0]) if position is None else position) / F.lit(range_width)).cast("long"))
    else:
        ranged = ranges.assign(df).withColumnRenamed("__bucket", "__range")
    folded = ranged.repartition(*names).mapInPandas(
        _fold_share(names, order, step, zero, state_schema.names), T.StructType([ranged.schema[c] for c in names] + state_fields)
    )
    grouped = folded.withColumn("__group", F.pmod(F.xxhash64(*keys), F.lit(STATE_GROUPS)))
    return grouped.groupBy("__group").applyInPandasWithState(
        _merge_step(keys, merge, state_schema), out_schema, "held binary", "append", GroupStateTimeout.NoTimeout
    )
