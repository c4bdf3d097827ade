"""Byte-pair encoding with segment trees, many pieces side by side.

A piece's bytes are the leaves of a segment tree whose nodes hold the smallest
pair rank below them and, among equal ranks, the leftmost position. The root
names the next merge; a merge changes the two pairs around it and empties a
leaf, so it costs three leaf-to-root updates whatever the piece's length.
Pieces of similar length share arrays and advance together, one merge each per
step.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import IdTable, read_definition, slices, worker_encoder
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

#: How texts are cut before merging: contractions, letters, digits, other marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
SLAB = 1 << 20


class ByteBpe(IdTable):
    """Ids by a rank file (a base64 byte string and its rank per line), as ``encode_ordinary`` gives them."""

    def __init__(self, ranks: str, pattern: str = SPLIT, **options):
        super().__init__(**options)
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.pattern = regex.compile(pattern)
        size = self.size = max(self.ranks.values()) + 1
        merges = {
            self.ranks[t[:i]] * size + self.ranks[t[i:]]: r
            for t, r in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()] + [NONE], np.int64)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = np.array(tokens, object)

    def split(self, strings):
        return {s: self.pattern.findall(s) for s in strings}

    def encode(self, pieces):
        raw = [p.encode() for p in pieces]
        known = [i for i, b in enumerate(raw) if b in self.ranks]
        ids = [np.fromiter((self.ranks[raw[i]] for i in known), np.uint32, len(known))]
        order, counts = known, [np.ones(len(known), np.int64)]
        by_width: dict[int, list[int]] = {}
        for i, b in enumerate(raw):
            if b not in self.ranks:
                by_width.setdefault(1 << (len(b) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            rows = max(1, SLAB // width)
            for at in range(0, len(members), rows):
                some = members[at : at + rows]
                got, n = self._merge([raw[i] for i in some], width)
                order, ids, counts = order + some, [*ids, got], [*counts, n]
        return [pieces[i] for i in order], np.concatenate(ids), np.concatenate(counts)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make, NONE if there is none; a neighbour of -1 is no token."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        place = np.arange(width)
        # One column more on the right: the end of a piece, whose id is -1.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :-1] = np.where(place < sizes[:, None], self.byte_ids[data], -1)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int64)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(rank < NONE, rank * width + place, NONE)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        r = np.flatnonzero(tree[:, 1] < NONE)
        while len(r):
            top = tree[r, 1]
            i = top % width
            j = after[r, i]
            k = after[r, j]
            ids[r, i], ids[r, j] = top // width, -1
            after[r, i], before[r, k] = k, i
            b = before[r, i]
            self._put(tree, r, j, np.full(len(r), NONE), width)
            self._put(tree, r, i, self._rank(ids[r, i], ids[r, k]), width)
            has = b >= 0
            self._put(tree, r[has], b[has], self._rank(ids[r[has], b[has]], ids[r[has], i[has]]), width)
            r = r[tree[r, 1] < NONE]
        alive = ids[:, :-1] >= 0
        return ids[:, :-1][alive].astype(np.uint32), alive.sum(1)

    @staticmethod
    def _put(tree: np.ndarray, r: np.ndarray, leaf: np.ndarray, rank: np.ndarray, width: int) -> None:
        """Set one leaf per row and renew the nodes above it."""
        node = leaf + width
        tree[r, node] = np.where(rank < NONE, rank * width + leaf, NONE)
        node >>= 1
        while node.size and node[0]:
            tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
            node >>= 1

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


def _encode_batches(ranks):
    def run(batches):
        bpe = worker_encoder(ranks.value, ByteBpe)
        for batch in slices(batches):
            flat, bounds = bpe.ids(batch.column(1))
            flat = flat.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                ["doc_id", "ids"],
            )

    return run


def encode_texts(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids``: the little-endian 32-bit ids of each whole text; a null text counts as empty and has none.

    Rows map one to one, repeated ones and null ids included.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_definition(ranks_path))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_encode_batches(sent), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with ``decoded``, the bytes that the ids stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(read_definition(ranks_path))

    def run(batches):
        bpe = worker_encoder(sent.value, ByteBpe)
        for batch in slices(batches):
            decoded = [bpe.decode(np.frombuffer(x.as_buffer(), "<u4")) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
