"""Near-duplicate vectors by an epsilon grid order join.

Two vectors are linked if their cosine reaches a threshold, that is, if their
directions lie within a distance epsilon. Directions are projected on their
leading principal axes and sorted by the cells of a grid with that width. An
interval of this sequence has a bounding box; two intervals whose boxes lie
farther apart than epsilon hold no link. The join starts with the whole
sequence against itself and cuts both sides again and again, until what is left
fits one task, which goes on in the same way and compares the rest in full.

Equal vectors are one entry with a weight, and a task reports each vector's
number of links and one connection, never all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.near_dedup import components
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

AXES = 8
FANOUT = 8
TILE = 8192
PIECE = 1024
SAMPLE_ROWS = 20_000


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by the largest component first, so that squares stay in range."""
    x = vectors.astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which directions reach the threshold: in single precision, and in double where that could err."""
    cosine = a.astype(np.float32) @ b.astype(np.float32).T
    found = cosine >= threshold
    x, y = np.nonzero(np.abs(cosine - threshold) <= 2.5e-7 * a.shape[1] + 1e-6)
    for at in range(0, len(x), 1 << 16):
        i, j = x[at : at + (1 << 16)], y[at : at + (1 << 16)]
        found[i, j] = (a[i] * b[j]).sum(1) >= threshold
    return found


def smallest_reached(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a matrix of links, the smallest row that it is connected with."""
    rows, none = np.arange(len(found)), len(found)
    while True:
        columns = np.where(found, rows[:, None], none).min(0, initial=none)
        least = np.minimum(rows, np.where(found, columns, none).min(1, initial=none))
        if (least == rows).all():
            return rows, columns
        rows = least


class Side:
    """A tile's directions in grid order, their places on the leading axes, weights and links found."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("rank")
        self.ids, self.weight = table["id"].to_numpy(), table["n"].to_numpy()
        self.x, self.lead = directions(_matrix(table["v"])), _matrix(table["lead"])
        self.links = np.zeros(len(self.ids), np.int64)


def join_intervals(a: Side, b: Side, threshold: float, edges: list) -> None:
    """Count the links between two tiles (or within one) and collect connections that keep their groups together."""
    reach = (2 - 2 * threshold) ** 0.5 + 1e-9
    todo = [(0, len(a.ids), 0, len(b.ids))]
    while todo:
        i, j, k, m = todo.pop()
        if i == j or k == m or (a is b and k < i):
            continue
        one, two = a.lead[i:j], b.lead[k:m]
        gap = np.maximum(np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)), 0)
        if (gap * gap).sum() > reach * reach:
            continue
        if max(j - i, m - k) > PIECE:
            # Halves of whole pieces, so that an interval and itself are always cut alike.
            half = lambda p, q: p + (-(-(q - p) // PIECE) + 1) // 2 * PIECE if q - p > PIECE else q
            x, y = half(i, j), half(k, m)
            todo += [(p, q, r, s) for p, q in ((i, x), (x, j)) for r, s in ((k, y), (y, m))]
            continue
        found = linked(a.x[i:j], b.x[k:m], threshold)
        if a is b and i == k:
            np.fill_diagonal(found, False)
        if not found.any():
            continue
        a.links[i:j] += found @ b.weight[k:m]
        if not (a is b and i == k):
            b.links[k:m] += a.weight[i:j] @ found
        p, q = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
        rows, columns = smallest_reached(found[np.ix_(p, q)])
        edges.append(np.column_stack([a.ids[i:j][p], a.ids[i:j][p[rows]]]))
        edges.append(np.column_stack([b.ids[k:m][q], a.ids[i:j][p[columns]]]))


def _join(threshold: float):
    """Links and connections of a pair of tiles, or of one tile."""

    def run(table: pa.Table) -> pa.Table:
        second = table["second"].to_numpy()
        sides = [Side(table.filter(pa.array(second == which))) for which in np.unique(second)]
        edges: list = []
        join_intervals(sides[0], sides[-1], threshold, edges)
        pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *edges]), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        own = np.concatenate([s.ids[s.links > 0] for s in sides])
        links = np.concatenate([s.links[s.links > 0] for s in sides])
        return pa.table(
            {
                "id": np.concatenate([pairs[:, 0], own]),
                "other": np.concatenate([pairs[:, 1], own]),
                "links": np.concatenate([np.zeros(len(pairs), np.int64), links]),
            }
        )

    return run


def _near(a: str, b: str) -> str:
    """SQL for the squared distance of two boxes, each with arrays ``low`` and ``high``."""
    gap = f"zip_with(zip_with({a}.low, {b}.high, (x, y) -> x - y), zip_with({b}.low, {a}.high, (x, y) -> x - y), (x, y) -> greatest(x, y, 0D))"
    return f"aggregate({gap}, 0D, (s, x) -> s + x * x)"


def close_intervals(boxes: DataFrame, most: int, reach: float) -> DataFrame:
    """``a, b`` (``a <= b``) of the tiles whose boxes (``tile, low, high``) lie within ``reach``; tiles are numbered below ``most``."""
    levels = 0
    while FANOUT**levels < most:
        levels += 1
    pairs = boxes.sparkSession.range(1).selectExpr("0L AS a", "0L AS b")
    axes = range(AXES)
    for level in range(levels, -1, -1):
        interval = F.floor(F.col("tile") / FANOUT**level).alias("interval")
        low, high = (F.array(*[f(F.col(c)[i]) for i in axes]).alias(c) for f, c in ((F.min, "low"), (F.max, "high")))
        held = boxes.groupBy(interval).agg(low, high).withColumn("parent", F.floor(F.col("interval") / FANOUT))
        if level == levels:
            held = held.withColumn("parent", F.lit(0).cast("long"))
        a, b = held.alias("x"), held.alias("y")
        met = pairs.join(a, F.col("a") == F.col("x.parent")).join(b, F.col("b") == F.col("y.parent"))
        near = met.where("x.interval <= y.interval").where(F.expr(_near("x", "y")) <= reach * reach)
        pairs = near.select(F.col("x.interval").alias("a"), F.col("y.interval").alias("b"))
    return pairs


def near_vectors(
    vectors: DataFrame, work_dir: str, threshold: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``id, links, component`` of every row.

    ``links`` is the number of other vectors with a cosine of at least
    ``threshold`` and ``component`` the smallest id reachable over such links.
    Vectors that are null or zero, that hold null or non-finite components, or
    whose length is not the most common one have no links and are their own
    component, as are rows with a null id (whose component is null). Rows
    sharing an id with different vectors each count as a vector. An empty
    table gives an empty result. ``work_dir`` must be new.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v"))
    fine = "coalesce(id IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x != 0), false)"
    valid = rows.where(fine)
    size = valid.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    valid = valid.where(F.size("v") == size["size"])
    entries = valid.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    sample = directions(_matrix(entries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()["v"]))
    axes = spark.sparkContext.broadcast(np.linalg.eigh(np.cov(sample.T, bias=True).reshape(size["size"], -1))[1][:, ::-1][:, :AXES])
    reach = (2 - 2 * threshold) ** 0.5 + 1e-9

    def project(batches):
        for b in batches:
            if b.num_rows:
                lead = directions(_matrix(b.column("v"))) @ axes.value
                lead = np.pad(lead, ((0, 0), (0, AXES - lead.shape[1])))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(lead))], [*b.schema.names, "lead"])

    kind = f"v {rows.schema['v'].dataType.simpleString()}, id long, n long, lead array<double>"
    cells = F.transform("lead", lambda x: F.floor(x / reach))
    ordered = entries.select("v", "id", "n").mapInArrow(project, kind).withColumn("cells", cells)
    ordered = ordered.repartitionByRange("cells", "id").sortWithinPartitions("cells", "id").drop("cells")
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/sequence")
    sequence = spark.read.parquet(f"{work_dir}/sequence").withColumn("part", F.shiftright("place", 33))
    # One row for each partition written: where its stretch of the sequence begins.
    parts = sequence.groupBy("part").agg(F.count("*").alias("held"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", (before - F.col("first")).alias("shift"))
    ranked = sequence.join(F.broadcast(starts), "part").withColumn("rank", F.col("place") + F.col("shift"))
    tiled = ranked.withColumn("tile", F.floor(F.col("rank") / TILE)).select("tile", "rank", "id", "n", "v", "lead")

    low, high = (F.array(*[f(F.col("lead")[i]) for i in range(AXES)]).alias(c) for f, c in ((F.min, "low"), (F.max, "high")))
    tiled.groupBy("tile").agg(low, high).write.parquet(f"{work_dir}/boxes")
    boxes = spark.read.parquet(f"{work_dir}/boxes")
    close_intervals(boxes, boxes.agg(F.max("tile")).first()[0] + 1, reach).write.parquet(f"{work_dir}/intervals")
    pairs = spark.read.parquet(f"{work_dir}/intervals")

    # A tile against itself is sent once.
    sent = pairs.selectExpr("a AS tile", "a", "b", "false AS second").unionByName(
        pairs.where("a != b").selectExpr("b AS tile", "a", "b", "true AS second")
    )
    joined = tiled.join(sent, "tile").drop("tile").groupBy("a", "b").applyInArrow(_join(threshold), "id long, other long, links long")
    joined.write.parquet(f"{work_dir}/links")
    found = spark.read.parquet(f"{work_dir}/links")
    counts = found.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.where("id != other").selectExpr("id AS a", "other AS b")
    groups = components(edges, f"{work_dir}/components")
    entry = entries.select("v", F.col("id").alias("entry"), "n")
    known = entry.join(counts.withColumnRenamed("id", "entry"), "entry", "left").join(groups.withColumnRenamed("id", "entry"), "entry", "left")
    known = known.select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "entry").alias("component")
    )
    return valid.join(known, "v").select("id", "links", "component").unionByName(
        rows.where(F.expr(f"NOT ({fine}) OR size(v) != {size['size']}")).select(
            "id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component")
        )
    )
