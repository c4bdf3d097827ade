"""Hard negatives from a multiway hyperplane tree with exact results.

A node of the tree has several split points, and a vector goes down to the
nearest of them. For each split point the tree stores between which distances
the vectors of every sibling subtree lie. A search asks for scores in a window,
which is a ring of distances around the anchor; a subtree whose stored ranges
cannot meet the ring is left out, and the leaves that remain are compared in
full. One extra dimension gives all vectors the same length, so that scores
and distances order alike.

The tree is fitted on a bounded sample and has at most ``MOST_LEAVES`` leaves;
its ranges cover all vectors, and large leaves are compared in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.shipping import ship_by_value

ship_by_value(__name__)

FANOUT = 12
LEAF_ROWS = 2000
BLOCK_ROWS = 8192
MOST_LEAVES = 4096
SAMPLE_ROWS = 20_000
ANY = 1 << 62


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0))


class HyperplaneTree:
    """Split points by node; a child is a node (from 0) or a leaf (``-1 - leaf``)."""

    def __init__(self, sample: np.ndarray, leaves: int, longest: float, seed: int = 5):
        self.longest, self.leaves = longest, 0
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.ranges: np.ndarray | None = None
        self.root = self._split(self.level(sample), leaves, np.random.default_rng(seed))

    def level(self, x: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that makes them all as long as the longest."""
        x = x.astype(np.float64)
        return np.column_stack([x, np.sqrt(np.maximum(self.longest**2 - (x * x).sum(1), 0))])

    def _split(self, x: np.ndarray, leaves: int, rng: np.random.Generator) -> int:
        points = x[:0]
        if leaves > 1 and len(x) > 1:
            # Each split point is the one farthest from those before it, of a few drawn ones.
            drawn = x[rng.permutation(len(x))[: 4 * FANOUT]]
            away, chosen = np.full(len(drawn), np.inf), [0]
            while len(chosen) < min(FANOUT, leaves):
                away = np.minimum(away, distances(drawn, drawn[chosen[-1:]])[:, 0])
                if away.max() < 1e-6 * self.longest:
                    break
                chosen.append(int(away.argmax()))
            points = drawn[chosen]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(points)
        self.children.append([])
        near = distances(x, points).argmin(1)
        for i in range(len(points)):
            own = x[near == i]
            self.children[node].append(self._split(own, round(leaves * len(own) / len(x)), rng))
        return node

    def place(self, x: np.ndarray, ranges: np.ndarray | None = None) -> np.ndarray:
        """The leaf of each levelled vector; widens ``ranges`` (node, split point, child, least and most) to hold them."""
        leaf, todo = np.zeros(len(x), np.int64), [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                d = distances(x[rows], self.points[node])
                near = d.argmin(1)
                for i, child in enumerate(self.children[node]):
                    own = near == i
                    if ranges is not None and own.any():
                        held = ranges[node, : d.shape[1], i]
                        np.minimum(held[:, 0], d[own].min(0), out=held[:, 0])
                        np.maximum(held[:, 1], d[own].max(0), out=held[:, 1])
                    todo.append((child, rows[own]))
        return leaf

    def empty_ranges(self) -> np.ndarray:
        return np.tile([np.inf, -np.inf], (len(self.points), FANOUT, FANOUT, 1))

    def reach(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[np.ndarray]:
        """The leaves that may hold a vector whose score with the anchor lies between ``least`` and ``most``."""
        own = (anchors.astype(np.float64) ** 2).sum(1) + self.longest**2
        slack = 1e-6 * self.longest
        inner, outer = (np.sqrt(np.maximum(own - 2.0 * s, 0)) for s in (most, least))
        x = np.column_stack([anchors, np.zeros(len(anchors))]).astype(np.float64)
        found: list[list[int]] = [[] for _ in anchors]
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                for r in rows:
                    found[r].append(-1 - node)
                continue
            d = distances(x[rows], self.points[node])
            # Any vector in the ring is at least and at most this far from each split point.
            low = np.maximum(np.maximum(inner[rows, None] - d, d - outer[rows, None]), 0) - slack
            high = d + outer[rows, None] + slack
            for i, child in enumerate(self.children[node]):
                held = self.ranges[node, : d.shape[1], i]
                meets = ((held[:, 0] <= high) & (held[:, 1] >= low)).all(1)
                if meets.any():
                    todo.append((child, rows[meets]))
        return [np.array(f, np.int64) for f in found]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact integer inner products; as doubles, which are faster, where none can reach 2 ** 53."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    return (x.astype(np.float64) @ y.T.astype(np.float64)).astype(np.int64) if largest < 2**53 else x @ y.T


def _first(k: int, same_label: bool):
    """Each anchor's first ``k`` rows of a block in each of its windows."""

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(4)]
        if asked.num_rows and held.num_rows:
            held = held.sort_by("id")
            ids, labels, x = held["id"].to_numpy(), held["label"].to_numpy(), _matrix(held["v"])
            anchors, own, q = asked["anchor"].to_numpy(), asked["label"].to_numpy(), _matrix(asked["q"])
            least, most = asked["least"].to_pylist(), asked["most"].to_pylist()
            for at in range(0, len(q), 256):
                for i, score in enumerate(scores(q[at : at + 256], x), at):
                    fits = np.flatnonzero(((labels == own[i]) == same_label) & (ids != anchors[i]))
                    fits = fits[np.argsort(-score[fits], kind="stable")]  # ties keep the order of ids
                    falling = -score[fits]
                    for w, (low, high) in enumerate(zip(least[i], most[i])):
                        first = np.searchsorted(falling, -high)
                        best = fits[first : min(first + k, np.searchsorted(falling, -low, side="right"))]
                        for column, values in zip(out, (np.full(len(best), anchors[i]), np.full(len(best), w), ids[best], score[best])):
                            column.append(values)
        return pa.table(dict(zip(("anchor", "window", "id", "score"), map(np.concatenate, out))))

    return run


class Index:
    """All vectors (``id, label, v``) by leaf of a tree, written to ``work_dir``."""

    def __init__(self, rows: DataFrame, work_dir: str):
        spark = rows.sparkSession
        square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
        n, longest = rows.agg(F.count("*"), F.max(F.sqrt(square))).first()
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()
        tree = HyperplaneTree(_matrix(sample["v"]), min(MOST_LEAVES, n // LEAF_ROWS), max(longest, 1.0))
        sent = spark.sparkContext.broadcast(tree)

        def place(batches):
            for b in batches:
                if b.num_rows:
                    leaf = pa.array(sent.value.place(sent.value.level(_matrix(b.column("v")))))
                    yield pa.RecordBatch.from_arrays([*b.columns, leaf], [*b.schema.names, "leaf"])

        def measure(batches):
            ranges = sent.value.empty_ranges()
            for b in batches:
                if b.num_rows:
                    sent.value.place(sent.value.level(_matrix(b.column("v"))), ranges)
            at = np.flatnonzero(np.isfinite(ranges[..., 0]))
            least, most = ranges.reshape(-1, 2)[at].T
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(least), pa.array(most)], ["at", "least", "most"])

        kind = f"id long, label {rows.schema['label'].dataType.simpleString()}, v array<long>, leaf long"
        rows.select("id", "label", "v").mapInArrow(place, kind).write.parquet(f"{work_dir}/leaves")
        placed = spark.read.parquet(f"{work_dir}/leaves")
        # Ranges and leaf sizes are bounded by the size of the tree.
        found = placed.select("v").mapInArrow(measure, "at long, least double, most double")
        found = found.groupBy("at").agg(F.min("least").alias("least"), F.max("most").alias("most")).toArrow()
        tree.ranges = tree.empty_ranges()
        tree.ranges.reshape(-1, 2)[found["at"].to_numpy()] = np.column_stack([found["least"], found["most"]])
        self.tree = spark.sparkContext.broadcast(tree)
        self.blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        self.rows = placed.join(F.broadcast(self.blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))

    def _scan(self, asks: DataFrame, k: int, same_label: bool, everywhere: bool) -> DataFrame:
        tree = self.tree

        def leaves(batches):
            for b in batches:
                if b.num_rows:
                    q = _matrix(b.column("q"))
                    if everywhere:
                        low, high = (np.array([f(w) for w in b.column(c).to_pylist()], np.float64) for c, f in (("least", min), ("most", max)))
                        found = tree.value.reach(q, low, high)
                    else:
                        found = tree.value.place(tree.value.level(q))[:, None]
                    yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(found), pa.list_(pa.int64()))], [*b.schema.names, "leaves"])

        label = asks.schema["label"].dataType.simpleString()
        kind = f"anchor long, label {label}, q array<long>, least array<long>, most array<long>"
        sent = asks.mapInArrow(leaves, f"{kind}, leaves array<long>").withColumn("leaf", F.explode("leaves")).drop("leaves")
        sent = sent.join(F.broadcast(self.blocks), "leaf").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks")
        held = self.rows.select("leaf", "block", "id", "label", "v").groupBy("leaf", "block")
        found = sent.groupBy("leaf", "block").cogroup(held).applyInArrow(
            _first(k, same_label), "anchor long, window long, id long, score long"
        )
        place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    def first(self, asks: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``anchor, window, id, score, rank``: each window's ``k`` best rows, ties to the smaller id.

        ``asks`` has ``anchor, label, q`` and the windows' bounds in the arrays
        ``least`` and ``most``. The anchor's own leaf is searched first; if it
        fills a window, only better scores are of interest anywhere else.
        """
        near = self._scan(asks, k, same_label, everywhere=False).where(F.col("rank") == k)
        bounds = near.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("known"))
        narrowed = F.expr("transform(least, (s, w) -> coalesce(known[CAST(w AS LONG)], s))")
        closer = asks.join(bounds, "anchor", "left").select("anchor", "label", "q", narrowed.alias("least"), "most")
        return self._scan(closer, k, same_label, everywhere=True)


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, label: str, scale: int) -> DataFrame:
    """``id, label, v`` of the rows that take part, with each component as ``floor(scale * x)``."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("v"))
    fine = "id IS NOT NULL AND label IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return rows.where(fine).withColumn("v", F.transform("v", lambda x: F.floor(x * scale))).dropDuplicates(["id"])


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, work_dir: str, positives: int = 5, negatives: int = 5, percent: int = 80,
    scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the vectors with components ``floor(scale *
    x)``. An anchor's positives are its ``positives`` nearest others of the same
    label; the negatives of a positive are the ``negatives`` best rows of other
    labels that score at most as high, and at least ``percent`` hundredths of
    it. Ties go to the smaller id. ``is_anchor`` is a condition on ``id``.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part, nor do vectors whose length is not the most
    common one. Rows sharing an id count once. The result is empty where no
    anchor has a positive. Scores have to fit a 64-bit integer.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, vec_id, embedding, label, scale)
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], kind)
    index = Index(rows.where(F.size("v") == size["size"]), work_dir)
    anchors = index.rows.where(is_anchor).select(F.col("id").alias("anchor"), "label", F.col("v").alias("q"))
    anything = anchors.select("*", F.array(F.lit(-ANY)).alias("least"), F.array(F.lit(ANY)).alias("most"))
    index.first(anything, positives, True).write.parquet(f"{work_dir}/positives")
    # Below zero, a share of a score is larger than the score, so no window is left.
    found = spark.read.parquet(f"{work_dir}/positives").where("score >= 0")
    near = found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    least = F.expr(f"transform(near, p -> (p.score * {percent} + 99) div 100)")
    asks = anchors.join(near, "anchor").select("anchor", "label", "q", least.alias("least"), F.col("near.score").alias("most"))
    best = index.first(asks, negatives, False)
    positive = near.select("anchor", F.posexplode("near").alias("window", "positive"))
    return best.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
