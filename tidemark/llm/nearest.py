"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors are dealt to lists around centres fitted on a bounded sample. How many
lists a query needs depends on the vectors, so it is measured: a full scan for
some of the queries tells in which lists their true neighbours lie. Within a
probed list, rotated vectors are read a block of columns at a time; a
candidate whose distance so far makes it too unlikely to enter the result is
abandoned. What remains is scored on the original vectors in double precision.

Neighbouring lists are searched in one task, one after the other. The
neighbours found so far bound the search of the next list, and the task
returns only the best of all its lists.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.shipping import ship_by_value

ship_by_value(__name__)

LIST_ROWS = 2000
COLUMNS = 16
LEAST_PROBES = 32

# What one task searches: neighbouring lists, cut where their vectors exceed the bytes, for so many queries at a time.
GROUP_LISTS = 32
BLOCK_BYTES = 2**25
ASKED_ROWS = 10_000

# Numbers in the largest matrix that a task or the driver holds beside the vectors.
CELLS = 2**22


class Index:
    """Rotation and list centres. One extra dimension turns the largest inner product into the smallest distance."""

    def __init__(self, sample: np.ndarray, lists: int, norm: float, seed: int = 11, turns: int = 12):
        rng = np.random.default_rng(seed)
        self.norm = norm
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
        x = self.rotated(sample)
        self.centres = x[rng.choice(len(x), min(lists, len(x)), replace=False)]
        for _ in range(turns):
            nearest = self.lists(x, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, x)
            n = np.bincount(nearest, minlength=len(sums))
            self.centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], self.centres)
        # Lists that lie next to each other along the widest axis get neighbouring numbers, and so share a task.
        spread = self.centres - self.centres.mean(0)
        self.centres = self.centres[np.argsort(spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1])]

    def rotated(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        more = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.norm**2 - (x * x).sum(1), 0))
        return np.column_stack([x, more]) @ self.rotation

    def distances(self, rotated: np.ndarray) -> np.ndarray:
        """Squared distance to every centre, less the vector's own square."""
        return (self.centres**2).sum(1) - 2 * rotated @ self.centres.T

    def lists(self, rotated: np.ndarray, probes: int) -> np.ndarray:
        probes, step = min(probes, len(self.centres)), max(1, CELLS // len(self.centres))
        parts = [np.argpartition(self.distances(rotated[at : at + step]), probes - 1, axis=1)[:, :probes] for at in range(0, len(rotated), step)]
        return np.concatenate(parts) if parts else np.zeros((0, probes), np.int64)


def scan(queries: np.ndarray, x: np.ndarray, limit: np.ndarray, k: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row of ``x`` that may be among the query's ``k`` nearest, all rotated.

    ``limit`` is the squared distance that each query's answers cannot exceed, infinite where none is known yet.
    """
    size, rows, limit = x.shape[1], np.arange(len(x)), limit.copy()
    rounding = 1e-12 * ((queries**2).sum(1) + (x**2).sum(1).max())[:, None]
    so_far = np.zeros((len(queries), len(x)))
    for at in range(0, size, COLUMNS):
        end = min(at + COLUMNS, size)
        q, part = queries[:, at:end], x[rows, at:end]
        so_far += (q**2).sum(1)[:, None] + (part**2).sum(1) - 2 * q @ part.T
        new = np.flatnonzero(np.isinf(limit))
        if at == 0 and len(new) and len(x) >= k:  # the distance of k likely rows bounds the k-th smallest
            first = np.argpartition(so_far[new], k - 1, axis=1)[:, :k]
            limit[new] = ((x[first] - queries[new, None]) ** 2).sum(2).max(1)
        # A partial distance scaled to all dimensions exceeds the limit by this much only for true outsiders.
        slack = 1.0 if end == size else (1 + certainty / end**0.5) ** 2
        so_far[so_far * (size / end) > limit[:, None] * slack + rounding * (size / end)] = np.inf
        left = (so_far < np.inf).any(0)
        if not left.all():
            rows, so_far = rows[left], so_far[:, left]
    query, row = np.nonzero(so_far < np.inf)
    return query, rows[row]


def best_of_lists(index: Index, q: np.ndarray, probed: list, x: np.ndarray, ids: np.ndarray, lists: np.ndarray, k: int, certainty: float):
    """``query, row, score`` of the ``k`` nearest rows of ``x`` to each query among the lists that it probes.

    Equal scores go to the smaller of ``ids``. The lists are searched in turn, within the limits set by those before.
    """
    rotated, turned = index.rotated(x), index.rotated(q, True)
    limit = np.full(len(q), np.inf)
    asking, asked = np.repeat(np.arange(len(q)), [len(p) for p in probed]), np.concatenate(probed)
    query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for one in np.unique(lists):
        members, who = np.flatnonzero(lists == one), asking[asked == one]
        step = max(1, CELLS // max(len(members), k * x.shape[1]))
        for at in range(0, len(who), step):
            some = who[at : at + step]
            i, j = scan(turned[some], rotated[members], limit[some], k, certainty)
            i, j = some[i], members[j]
            for start in range(0, len(i), CELLS // x.shape[1] + 1):
                part = slice(start, start + CELLS // x.shape[1] + 1)
                query, row = np.concatenate([query, i[part]]), np.concatenate([row, j[part]])
                score = np.concatenate([score, (x[j[part]] * q[i[part]]).sum(1)])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == k - 1
        # The squared distance of a rotated pair follows from its inner product.
        limit[query[last]] = (q[query[last]] ** 2).sum(1) + index.norm**2 - 2 * score[last]
        query, row, score = query[place < k], row[place < k], score[place < k]
    return query, row, score


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def probes_needed(rows: DataFrame, asked: DataFrame, index, k: int, recall: float, tried: int) -> int:
    """How many lists hold a share ``recall`` of the ``k`` true neighbours of ``asked``.

    Measured by a full scan of ``rows`` for at most ``tried`` queries. Both
    tables have the columns ``id, v``; ``index`` is a broadcast :class:`Index`.
    """
    some = asked.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(tried).toPandas()
    if some.empty:
        return 1
    own, q = some["id"].to_numpy(), _matrix(some["v"])

    def run(batches):
        ids, x = np.zeros(0, np.int64), np.zeros((0, q.shape[1]))
        for b in batches:
            ids = np.concatenate([ids, b.column("id").to_numpy()])
            x = np.concatenate([x, b.column("v").flatten().to_numpy().reshape(-1, q.shape[1])])
            if len(ids):
                score = np.where(own[:, None] == ids, -np.inf, q @ x.T)
                top = np.argpartition(-score, min(k, len(ids)) - 1, axis=1)[:, :k]
                best = np.take_along_axis(score, top, 1)
                used, top = np.unique(top, return_inverse=True)  # only these can still be among the nearest
                ids, x, top = ids[used], x[used], top.reshape(best.shape)
        if len(ids):
            query, place = np.nonzero(best > -np.inf)
            near = top[query, place]
            lists = index.value.lists(index.value.rotated(x), 1)[:, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(ids[near]), pa.array(lists[near]), pa.array(best[query, place])], ["query", "id", "list", "score"]
            )

    found = rows.select("id", "v").mapInArrow(run, "query long, id long, list long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    true = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "list").toPandas()
    if true.empty:
        return 1
    turn = index.value.distances(index.value.rotated(q, True)).argsort(1).argsort(1)
    return 1 + int(np.quantile(turn[true["query"], true["list"]], recall, method="higher"))


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int | None = None, certainty: float = 3.0, fit_rows: int = 20_000,
    vec_id: str = "vec_id", embedding: str = "embedding", recall: float = 0.95, tried: int = 256,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest of ``vectors`` without itself, ties to the smaller id.

    Vectors that are null or zero, or hold null or non-finite components, take
    no part, nor do those whose length is not the most common one. Of equal
    vectors only the ``k + 1`` smallest ids can be an answer, so a vector that
    makes up a third of the table is searched once. Rows sharing an id count
    once. Without valid vectors the result is empty. The centres are fitted on
    at most ``fit_rows`` vectors; all vectors are indexed. Each query searches
    ``probes`` lists, by default as many as :func:`probes_needed` finds for
    ``recall`` with ``tried`` queries, and never fewer than ``LEAST_PROBES``.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"

    def valid(df: DataFrame) -> DataFrame:
        v = df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v")).where("id IS NOT NULL")
        fine = "forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x != 0)"
        return v.where(fine).dropDuplicates(["id"])

    rows, asked = valid(vectors), valid(queries)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], result)
    rows, asked = rows.where(F.size("v") == sizes["size"]), asked.where(F.size("v") == sizes["size"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(fit_rows).select("v").toPandas()
    index = spark.sparkContext.broadcast(Index(_matrix(sample["v"]), max(1, sizes["n"] // LIST_ROWS), sizes["norm"]))

    copies = Window.partitionBy("v").orderBy("id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    one = asked.groupBy("v").agg(F.min("id").alias("id"))
    if probes is None:
        probes = LEAST_PROBES
        if len(index.value.centres) > probes:
            probes = max(probes, probes_needed(rows, one, index, k, recall, tried))

    width = sizes["size"]

    def dealt(query: bool):
        def run(batches):
            for b in batches:
                if b.num_rows:
                    x = index.value.rotated(b.column("v").flatten().to_numpy().reshape(-1, width), query)
                    lists = index.value.lists(x, probes if query else 1)
                    yield pa.RecordBatch.from_arrays([*b.select(["id", "v"]).columns, pa.array(list(lists), pa.list_(pa.int64()))], ["id", "v", "lists"])

        return run

    kind = "id long, v array<double>, lists array<long>"
    groups = F.explode(F.array_distinct(F.transform("lists", lambda one: F.floor(one / GROUP_LISTS)))).alias("group")
    held = kept.select("id", "v").mapInArrow(dealt(False), kind).select("id", "v", "lists", groups)
    probed = one.select("id", "v").mapInArrow(dealt(True), kind).select("id", "v", "lists", groups)
    # A row per group of lists, at most one for every GROUP_LISTS centres: how often its vectors and its queries are cut.
    blocks = held.groupBy("group").agg(F.ceil(F.count("*") * (8 * width) / BLOCK_BYTES).alias("blocks"))
    turns = probed.groupBy("group").agg(F.ceil(F.count("*") / ASKED_ROWS).alias("turns"))
    cuts = F.broadcast(blocks.join(turns, "group"))
    dealt_by, each = F.xxhash64("id"), "explode(sequence(0L, {} - 1))"
    held = held.join(cuts, "group").withColumn("block", F.pmod(dealt_by, "blocks")).withColumn("turn", F.expr(each.format("turns")))
    probed = probed.join(cuts, "group").withColumn("turn", F.pmod(dealt_by, "turns")).withColumn("block", F.expr(each.format("blocks")))

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        ids, lists = held["id"].to_numpy(), np.concatenate(held["lists"].to_list())
        query, row, score = best_of_lists(index.value, _matrix(asked["v"]), asked["lists"].to_list(), _matrix(held["v"]), ids, lists, k + 1, certainty)
        return pd.DataFrame({"query": asked["id"].to_numpy()[query], "vec_id": ids[row], "score": score})

    by = ["group", "block", "turn"]
    found = (
        probed.select(*by, "id", "v", "lists")
        .groupBy(*by)
        .cogroup(held.select(*by, "id", "v", "lists").groupBy(*by))
        .applyInPandas(nearest, "query long, vec_id long, score double")
    )
    order = [F.desc("score"), "vec_id"]
    top = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k + 1)
    twins = asked.join(one.withColumnRenamed("id", "query"), "v").selectExpr("id AS query_id", "query")
    return (
        twins.join(top, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
