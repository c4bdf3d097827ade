"""Keyed state as associative measures: one rule, a snapshot and a changelog.

Every table the jobs keep per key (latest stock, order total, last stock and
last order, the two sides of the symmetric join) is a fold whose step is
associative: a sum, or the maximum of a struct whose first fields say which
record wins. Writing the state as such *measures* gives two forms of the same
rule for free:

* ``summarize``: the state after all input, one row per key. It is a plain
  ``groupBy().agg()``, so Spark combines partial states on the map side and a
  hot key costs no more than any other.
* ``running``: the state after each input record, one row per record, the
  changelog a stream of the table would emit. It is a running window per key
  in arrival order. A *hot* key, one with more than ``chunk_rows`` records, is
  cut into arrival ranges that run in parallel; the first row of a range is a
  seed with the combined state of the key's earlier ranges.

Totals of doubles come from ``total``, whose result has the same bits however
the rows are split, so snapshot, changelog and stream agree exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM = "sum"
MAX = "max"

DEFAULT_CHUNK_ROWS = 1_000_000

# Both bound what reaches the driver and every executor. The keys after the largest hold less than this share of the
# rows each, so they need no cutting at any size.
MOST_HOT_KEYS = 10_000
MOST_RANGES = 10_000

# Doubles below the limit are summed as decimals, which leaves room for 100 million values at the limit.
EXACT = "decimal(38,18)"
EXACT_BELOW = 1e12


@dataclass(frozen=True)
class Measure:
    """One associative aggregate: ``kind`` is ``sum`` or ``max`` over ``expr``.

    ``expr`` is evaluated per input row; a null contributes nothing. For
    ``max`` the expression is usually a struct whose leading fields decide
    which record wins and whose last field carries the record.
    """

    name: str
    kind: str
    expr: Column

    def __post_init__(self) -> None:
        if self.kind not in (SUM, MAX):
            raise ValueError(f"unsupported measure kind {self.kind!r}")


def _agg(kind: str, col: Column) -> Column:
    return F.sum(col) if kind == SUM else F.max(col)


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def summarize(df: DataFrame, keys: str | Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """State per key after all rows: ``keys`` plus one column per measure."""
    keys = _as_list(keys)
    return df.groupBy(*keys).agg(*[_agg(m.kind, m.expr).alias(m.name) for m in measures])


def total(name: str, value: Column) -> list[Measure]:
    """Measures for the sum of a double column; read the sum with ``total_of(name)``.

    Adding doubles gives other last bits in another order. Values below
    ``EXACT_BELOW`` are therefore added as decimals with 18 places, which is
    exact in any order; only larger ones are added as doubles.
    """
    small = F.abs(value) < F.lit(EXACT_BELOW)
    return [
        Measure(name, SUM, F.when(small, value).cast(EXACT)),
        Measure(f"{name}_large", SUM, F.when(~small, value)),
    ]


def total_of(name: str) -> Column:
    """The sum kept by the measures of ``total``, null if there was no value."""
    small, large = F.col(name).cast("double"), F.col(f"{name}_large")
    return F.coalesce(small + large, small, large)


@dataclass(frozen=True)
class Ranges:
    """The hot keys of a log and the positions that cut their records into arrival ranges."""

    keys: list[str]
    position: Column
    hot: DataFrame | None
    cuts: list[float]

    def mark(self, df: DataFrame) -> DataFrame:
        """``df`` with ``__hot``, whether the row's key is hot."""
        if self.hot is None:
            return df.withColumn("__hot", F.lit(False))
        same = F.lit(True)
        for k in self.keys:
            same &= F.col(k).eqNullSafe(F.col(f"__hot_{k}"))
        found = df.join(F.broadcast(self.hot), same, "left")
        return found.select(*df.columns, F.col("__found").isNotNull().alias("__hot"))

    def assign(self, df: DataFrame) -> DataFrame:
        """``df`` with ``__bucket``: 0 for a key that stays whole, otherwise the number of the row's range, from 1."""
        cut = self.mark(df).withColumn("__range", F.lit(0))
        if self.cuts:
            splits = [-float("inf"), *self.cuts, float("inf")]
            placed = cut.drop("__range").withColumn("__at", self.position.cast("double"))
            cut = Bucketizer(splits=splits, inputCol="__at", outputCol="__range", handleInvalid="keep").transform(placed)
        bucket = F.when(F.col("__hot"), F.col("__range").cast("int") + 1).otherwise(0)
        return cut.select(*df.columns, bucket.alias("__bucket"))


def plan_ranges(
    df: DataFrame, keys: str | Sequence[str], position: Column, *, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> Ranges:
    """Find the hot keys of ``df`` and cut their records into ranges of about ``chunk_rows`` records.

    ``position`` is a number that never decreases along the arrival order: a
    sequence number, dense or with gaps, or a time in microseconds. The cuts
    are quantiles of the hot records' positions, so neither gaps nor bursts
    matter; only records that share a position are never parted. This counts
    the records per key at once, reading the keys alone; positions are read
    only if some key is hot.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    keys = _as_list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > chunk_rows)
    largest = counts.orderBy(F.desc("__n"), *keys).limit(MOST_HOT_KEYS).collect()
    if not largest:
        return Ranges(keys, position, None, [])
    fields = [T.StructField(f"__hot_{k}", df.schema[k].dataType) for k in keys]
    hot = df.sparkSession.createDataFrame([row[:-1] for row in largest], T.StructType(fields)).withColumn("__found", F.lit(True))
    parts = min(MOST_RANGES, -(-sum(row["__n"] for row in largest) // chunk_rows))
    found = Ranges(keys, position, hot, []).mark(df.withColumn("__at", position)).where("__hot")
    shares = [i / parts for i in range(1, parts)]
    cuts = found.agg(F.percentile_approx("__at", shares, 10 * parts)).first()[0]
    return Ranges(keys, position, hot, sorted({float(c) for c in cuts}))


def running(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    measures: Sequence[Measure],
    *,
    inclusive: bool = True,
    bucket_by: Column | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    ranges: Ranges | None = None,
    initial: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """State per key after (or, with ``inclusive=False``, just before) each row.

    Returns every column of ``df`` plus one column per measure. ``order`` is
    the arrival order within a key and must be unique per key. ``bucket_by``
    is a number that never decreases along it, by default the first order
    column (see ``plan_ranges``). ``ranges`` may hold the ranges already found
    for this log or for one with more rows. ``initial`` holds the state that
    keys have before the first row: the key columns and one column per measure.

    Rows already partitioned by key, as in a table bucketed by it, stay where
    they are. ``tasks`` deals them out anew, to so many tasks.
    """
    keys = _as_list(keys)
    order = _as_list(order)
    cols = list(df.columns)
    mcols = [f"__m{i}" for i in range(len(measures))]
    if ranges is None:
        position = F.col(order[0]) if bucket_by is None else bucket_by
        ranges = plan_ranges(df, keys, position, chunk_rows=chunk_rows)
    frame_end = Window.currentRow if inclusive else -1

    def combined(frame) -> list[Column]:
        return [_agg(m.kind, F.col(mc)).over(frame) for m, mc in zip(measures, mcols)]

    inputs = [m.expr.alias(mc) for m, mc in zip(measures, mcols)]
    rows = ranges.assign(df.select(*[F.col(c) for c in cols], *inputs)).withColumn("__seed", F.lit(False))
    if initial is not None:
        # A key's state so far comes before its first range, and only there: later ranges get it from their seeds.
        start = initial.select(*keys, *[F.col(m.name).alias(mc) for m, mc in zip(measures, mcols)])
        first = ranges.mark(start).withColumn("__bucket", F.col("__hot").cast("int")).drop("__hot")
        rows = rows.unionByName(first.withColumn("__seed", F.lit(True)), allowMissingColumns=True)
    parts = keys
    if ranges.hot is not None:
        parts = [*keys, "__bucket"]
        # Combined state of each hot key's ranges, then of all earlier ranges.
        partial = rows.where(F.col("__bucket") > 0).groupBy(*parts).agg(
            *[_agg(m.kind, F.col(mc)).alias(mc) for m, mc in zip(measures, mcols)]
        )
        earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        seeds = partial.select(*parts, *[c.alias(mc) for c, mc in zip(combined(earlier), mcols)], F.lit(True).alias("__seed"))
        rows = rows.unionByName(seeds.where(F.col("__bucket") > 1), allowMissingColumns=True)
    if tasks is not None:
        rows = rows.repartition(tasks, *parts)
    w = (
        Window.partitionBy(*parts)
        .orderBy(F.col("__seed").desc(), *[F.col(c).asc() for c in order])
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    after = rows.select(*[F.col(c) for c in cols], *[c.alias(m.name) for c, m in zip(combined(w), measures)], "__seed")
    return after.where(~F.col("__seed")).drop("__seed")
