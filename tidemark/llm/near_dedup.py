"""Near-duplicate documents by circulant MinHash, banding and exact confirmation.

Two permutations make a whole signature: the first scatters a shingle, the
second, shifted by one place for each coordinate, ranks it. Equal bands name
candidates. A bucket first links its members to one of them; after the linked
documents are merged, only members that are still apart are compared with
others, so a large group of copies costs a number of comparisons near its
size. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices, worker_state
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

WORDS = 5
BAND_ROWS = 6
BANDS = 42
UNIVERSE = 1 << 20
LIKELIEST = 2
TILE = 2000
LEAST = 512
TOP = np.uint64(0xFFFFFFFFFFFFFFFF)
PRIME = np.uint64(0x9E3779B97F4A7C15)
SIGNED = "id long, words long, digest binary, bands array<long>, sketch binary"
SETS = "id long, shingles binary, least binary"


def _mixed(h: np.ndarray, x: np.ndarray) -> np.ndarray:
    h = (h ^ x) * PRIME
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's five-word shingles.

    Words are runs without ASCII white space, A-Z in lower case. A text of
    one to four words has its whole sequence as one shingle; one without
    words, or a null one, has none.
    """
    cut = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    coded = cut.flatten().dictionary_encode()
    names = np.array(coded.dictionary.to_pylist(), object)
    codes = coded.indices.to_numpy()
    word = pd.util.hash_array(names, categorize=False)[codes] if len(names) else np.zeros(0, np.uint64)
    full = (names != "")[codes] if len(names) else np.zeros(0, bool)
    ends = np.append(0, np.cumsum(full))[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
    word = word[full]
    h = np.zeros(max(len(word) - WORDS + 1, 0), np.uint64)
    for i in range(WORDS if len(h) else 0):
        h = _mixed(h, word[i : i + len(h)])
    out = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(h[a : b - WORDS + 1]))
        else:
            one = np.full(1, b - a, np.uint64)
            for w in word[a:b]:
                one = _mixed(one, w)
            out.append(one[: b - a])
    return out


class Circulant:
    """Signatures of ``BANDS * BAND_ROWS`` coordinates from two permutations of the folded shingle space."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.size = BANDS * BAND_ROWS
        self.scatter = rng.permutation(UNIVERSE).astype(np.int64)
        ranks = rng.permutation(UNIVERSE).astype(np.uint32)
        # Row p: the ranks that a shingle scattered to place p has in all coordinates.
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: self.size]]), self.size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = self.scatter[(shingles % np.uint64(UNIVERSE)).astype(np.int64)]
        least = np.full(self.size, UNIVERSE, np.uint32)
        for at in range(0, len(places), 2048):
            np.minimum(least, self.shifted[places[at : at + 2048]].min(0), out=least)
        return least

    def bands(self, signature: np.ndarray) -> np.ndarray:
        h = np.arange(BANDS, dtype=np.uint64)
        for column in signature.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
            h = _mixed(h, column)
        return h.view(np.int64)


def _sign(batches):
    state = worker_state()
    make = state.setdefault("circulant", None) or Circulant()
    state["circulant"] = make
    for batch in slices(batches):
        sets = shingle_sets(batch.column(1))
        signs = [make.signature(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(list(map(_digest, sets)), pa.binary()),
                pa.array([make.bands(x) if len(s) else [] for s, x in zip(sets, signs)], pa.list_(pa.int64())),
                pa.array([x.astype(np.uint8).tobytes() for x in signs], pa.binary()),
            ],
            ["id", "words", "digest", "bands", "sketch"],
        )


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sets(batches):
    """Each text's shingles and the ``LEAST`` smallest of them, for rows whose set has the wanted digest."""
    for batch in slices(batches):
        rows = [(i, s) for i, d, s in zip(*map(pa.Array.to_pylist, batch.columns[::2]), shingle_sets(batch.column(1))) if _digest(s) == d]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([i for i, _ in rows], pa.int64()),
                pa.array([s.tobytes() for _, s in rows], pa.binary()),
                pa.array([s[:LEAST].tobytes() for _, s in rows], pa.binary()),
            ],
            ["id", "shingles", "least"],
        )


def least_equal(threshold: float) -> float:
    """Equal coordinates that a linked pair has at least, five standard errors allowed."""
    size = BANDS * BAND_ROWS
    return size * (threshold - 5 * (threshold * (1 - threshold) / size) ** 0.5)


class LeastShingles:
    """The smallest shingles of several sets, which tell the similarity of two of them.

    It is exact for sets of up to ``LEAST`` shingles. Of larger ones, the part
    of the union below the point to which both are known is a random sample.
    """

    def __init__(self, least: list[bytes], words: np.ndarray):
        self.values = np.frombuffer(b"".join(least), np.uint64)
        self.count = np.fromiter(map(len, least), np.int64, len(least)) // 8
        self.end = np.cumsum(self.count)
        self.top = np.where(words > LEAST, self.values[self.end - 1], TOP)

    def alike(self, i: int, others: np.ndarray, threshold: float) -> np.ndarray:
        """Which of ``others`` may reach the similarity with set ``i``, five standard errors allowed."""
        if not len(others):
            return np.zeros(0, bool)
        n = self.count[others]
        starts = np.cumsum(n) - n
        theirs = self.values[np.repeat(self.end[others] - n - starts, n) + np.arange(n.sum())]
        own = self.values[self.end[i] - self.count[i] : self.end[i]]
        top = np.minimum(self.top[others], self.top[i])
        known = theirs <= np.repeat(top, n)
        common = known & (own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs)
        both = np.add.reduceat(common, starts, dtype=np.int64)
        union = np.add.reduceat(known, starts, dtype=np.int64) + np.searchsorted(own, top, side="right") - both
        allowed = np.where(top == TOP, 1e-9, 5 * np.sqrt(threshold * (1 - threshold) / union))
        return both >= (threshold - allowed) * union


def _compare(threshold: float, best: int | None):
    """Pairs of a square's asking and other members, of different components, that may be linked; only each one's ``best``, if given."""

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, component, main, words = (table.column(c).to_numpy() for c in ("id", "component", "main", "words"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        least = LeastShingles(table.column("least").to_pylist(), words)
        other = np.flatnonzero(~asks)
        a, b = [], []
        for i in np.flatnonzero(asks) if len(other) else ():
            # Of two asking members, the one with the larger id reports the pair.
            fits = (component[other] != component[i]) & ((component[other] == main[i]) | (ids[other] < ids[i]))
            fits &= np.minimum(words[other], words[i]) >= threshold * np.maximum(words[other], words[i]) - 1e-6
            some = other[fits]
            equal = (sketch[some] == sketch[i]).sum(1)
            likely = np.flatnonzero(equal >= least_equal(threshold))
            likely = likely[least.alike(i, some[likely], threshold)]
            some = some[likely if best is None else likely[np.argsort(-equal[likely], kind="stable")[:best]]]
            a.append(np.maximum(ids[some], ids[i]))
            b.append(np.minimum(ids[some], ids[i]))
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return run


def _likely(threshold: float):
    """Pairs whose sizes allow the similarity and whose sketches do not rule it out."""
    size, least = BANDS * BAND_ROWS, least_equal(threshold)

    def run(batches):
        for b in batches:
            if b.num_rows:
                x, y = (np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint8).reshape(-1, size) for c in ("sa", "sb"))
                m, n = (b.column(c).to_numpy() for c in ("na", "nb"))
                fits = ((x == y).sum(1) >= least) & (np.minimum(m, n) >= threshold * np.maximum(m, n) - 1e-6)
                yield b.select(["a", "b"]).filter(pa.array(fits))

    return run


def _confirm(percent: int):
    def run(batches):
        for b in batches:
            ok = []
            for x, y in zip(b.column("sa"), b.column("sb")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield b.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``id, component`` (smallest id reachable) of every id in ``edges`` (``a, b``), which may be null-free longs in any order.

    Alternates between hanging larger neighbours and smaller neighbours under
    each node's smallest one, until nothing moves; each turn is written out.
    """
    spark = edges.sparkSession
    edges = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a != b").distinct()
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b")
        down = large.where("a != b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").selectExpr("b AS a", "m AS b").unionByName(least.selectExpr("a", "m AS b"))
        small.where("a != b").distinct().write.parquet(f"{work_dir}/{turn}")
        edges = spark.read.schema("a long, b long").parquet(f"{work_dir}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
        before, turn = now, turn + 1


def near_duplicates(
    docs: DataFrame, work_dir: str, doc_id: str = "doc_id", text: str = "text", percent: int = 80
) -> DataFrame:
    """``id, words, component`` for each distinct non-null document id.

    Two documents are linked if their shingle sets' intersection is at least
    ``percent`` hundredths of the union; ``component`` is the smallest id
    reachable over links, ``words`` the size of the set. Texts without words
    are linked with nothing. Of rows that share an id, one of them counts.
    ``work_dir`` must be new.
    """
    spark, threshold = docs.sparkSession, percent / 100
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(_sign, SIGNED).write.parquet(f"{work_dir}/signed")
    signed = spark.read.schema(SIGNED).parquet(f"{work_dir}/signed")

    # Equal sets act as one document, named by its smallest id.
    same = signed.where("words > 0").groupBy("digest").agg(F.min("id").alias("first"))
    signed.where("words > 0").join(same, "digest").where("id = first").dropDuplicates(["id"]).select(
        "id", "words", "digest", "bands", "sketch"
    ).write.parquet(f"{work_dir}/distinct")
    distinct = spark.read.parquet(f"{work_dir}/distinct")

    members = distinct.select("id", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members.join(hubs, "bucket").write.parquet(f"{work_dir}/members")
    members = spark.read.parquet(f"{work_dir}/members")

    # A linked document meets its partner in several bands; one met in a single band has none.
    often = members.groupBy("id").count().where("count > 1").select("id")
    wanted = distinct.join(often, "id", "left_semi")
    texts = rows.join(wanted.select("id", "digest"), "id").select("id", "text", "digest")
    texts.mapInArrow(_sets, SETS).dropDuplicates(["id"]).write.parquet(f"{work_dir}/sets")
    sets = spark.read.schema(SETS).parquet(f"{work_dir}/sets")
    sketches = wanted.select("id", "words", "sketch")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        full = pairs.join(sets.selectExpr("id AS a", "shingles AS sa"), "a").join(sets.selectExpr("id AS b", "shingles AS sb"), "b")
        full.select("a", "b", "sa", "sb").mapInArrow(_confirm(percent), "a long, b long").write.parquet(f"{work_dir}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{work_dir}/{name}")

    star = members.where("id != hub").selectExpr("id AS a", "hub AS b").distinct()
    star = star.join(sketches.selectExpr("id AS a", "words AS na", "sketch AS sa"), "a").join(
        sketches.selectExpr("id AS b", "words AS nb", "sketch AS sb"), "b"
    )
    star = star.select("a", "b", "na", "nb", "sa", "sb").mapInArrow(_likely(threshold), "a long, b long")
    links = linked(star, "star_links")
    merged = components(links, f"{work_dir}/star_components")

    def apart(merged: DataFrame) -> DataFrame:
        """Members of buckets that hold several components, with the bucket's largest one as ``main``."""
        named = members.where("size > 2").join(merged, "id", "left").selectExpr("bucket", "id", "coalesce(component, id) AS component")
        shares = named.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        largest = shares.groupBy("bucket").agg(
            F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("size")
        )
        return named.join(largest.where("parts > 1").drop("parts"), "bucket")

    def compared(merged: DataFrame, best: int | None) -> DataFrame:
        """Pairs that may be linked across components, found in squares of bounded size."""
        tiles = F.expr(f"sequence(0L, size DIV {TILE})")
        own = F.expr(f"pmod(xxhash64(id), size DIV {TILE} + 1)")
        rows_apart = apart(merged).join(sketches, "id").join(sets.select("id", "least"), "id")
        right = rows_apart.withColumns({"across": own, "down": F.explode(tiles), "asks": F.lit(False)})
        left = rows_apart.where("component != main").withColumns({"down": own, "across": F.explode(tiles), "asks": F.lit(True)})
        columns = ["bucket", "across", "down", "asks", "id", "component", "main", "words", "sketch", "least"]
        squares = left.select(columns).unionByName(right.select(columns)).groupBy("bucket", "across", "down")
        return squares.applyInArrow(_compare(threshold, best), "a long, b long").distinct()

    # First the likeliest partners, which merge most of what belongs together; then all that is still apart.
    links = links.unionByName(linked(compared(merged, LIKELIEST), "likeliest_links"))
    merged = components(links, f"{work_dir}/likeliest_components")
    links = links.unionByName(linked(compared(merged, None), "other_links"))
    merged = components(links, f"{work_dir}/components")

    return (
        signed.dropDuplicates(["id"])
        .select("id", "words", "digest")
        .join(same, "digest", "left")
        .selectExpr("id", "words", "coalesce(first, id) AS first")
        .join(merged.withColumnRenamed("id", "first"), "first", "left")
        .selectExpr("id", "words", "coalesce(component, first) AS component")
    )
