"""Packing of tokenised documents into fixed-length training sequences.

Each task packs its documents online by the sum-of-squares rule: a document's
remainder goes to the fill level that leaves the smallest sum of squared
counts of partially filled windows, which keeps every level useful for later
documents. Windows still open when a task ends are laid end to end across all
tasks and cut every ``window`` tokens, so that only the very last sequence of
the whole table is short.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import read_definition, slices, worker_encoder
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

PIECE_FIELDS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "part": pa.int64(), "place": pa.int64(), "offset": pa.int64(), "ids": pa.binary(),
}
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, place long, offset long, ids binary"


class Windows:
    """Partially filled windows by fill level; ``level_counts[h]`` windows hold h tokens."""

    def __init__(self, window: int):
        self.window = window
        self.level_counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window + 1)]

    def place(self, size: int, piece) -> list | None:
        """Put a piece of ``size`` < window tokens; returns the window's pieces when that fills it."""
        n, w = self.level_counts, self.window
        # Change of the sum of squares if the piece joins level h (0: a new window); a full window leaves the count.
        change = 2 * (n[size : w + 1] - n[: w + 1 - size]) + 2
        change[0] = 2 * n[size] + 1
        change[-1] = 1 - 2 * n[w - size]
        change[1:][n[1 : w + 1 - size] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        held = self.open[level].pop() if level else []
        held.append((level, piece))
        if level:
            n[level] -= 1
        if level + size == w:
            return held
        n[level + size] += 1
        self.open[level + size].append(held)
        return None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in PIECE_FIELDS]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE_FIELDS.values())], list(PIECE_FIELDS))


def _pack_batches(definition, end_id: int, window: int):
    def run(batches):
        encoder, part = worker_encoder(definition.value), TaskContext.get().partitionId()
        windows, closed = Windows(window), 0
        for batch in slices(batches):
            flat, bounds = encoder.ids(batch.column(1))
            out = []
            for doc_id, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                ids = np.append(flat[a:b], np.uint32(end_id)).astype("<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    piece = ids[start : start + window]
                    out.append((doc_id, start, window, zlib.crc32(piece), len(ids), part, closed, 0, None))
                    closed += 1
                if whole < len(ids):
                    full = windows.place(len(ids) - whole, (doc_id, whole, len(ids), ids[whole:]))
                    if full:
                        out += [(d, s, len(x), zlib.crc32(x), n, part, closed, at, None) for at, (d, s, n, x) in full]
                        closed += 1
            yield _batch(out)
        place, out = 0, []
        for held in (h for level in windows.open for h in level):
            for _, (doc_id, start, total, ids) in held:
                out.append((doc_id, start, len(ids), 0, total, part, place, None, ids.tobytes()))
                place += len(ids)
            if len(out) > 1000:
                yield _batch(out)
                out = []
        yield _batch(out)

    return run


def _cut_batches(window: int):
    """Cut pieces laid end to end (``place``: position over all tasks) where a sequence ends."""

    def run(batches):
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                ids, at = np.frombuffer(r["ids"], "<u4"), 0
                while at < len(ids):
                    sequence, offset = divmod(r["place"] + at, window)
                    x = ids[at : at + window - offset]
                    out.append((r["doc_id"], r["start"] + at, len(x), zlib.crc32(x), r["doc_tokens"], 0, sequence, offset, None))
                    at += len(x)
            yield _batch(out)

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, work_dir: str, end_id: int, window: int = 4096, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: where its ids lie in which sequence.

    A document is the ids of its whole text (null: empty) followed by
    ``end_id``; documents longer than ``window`` fill windows of their own.
    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. Repeated rows and null ids are packed as documents of their own;
    an empty table gives no pieces. ``work_dir`` must be new: the first pass is
    written there, so lost executors repeat single tasks, not the whole job.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    texts.mapInArrow(_pack_batches(sent, end_id, window), PIECES).write.parquet(f"{work_dir}/pieces")
    pieces = spark.read.schema(PIECES).parquet(f"{work_dir}/pieces")

    open_ = pieces.where("ids IS NOT NULL")
    # One row per task: the tokens that tasks before it left in open windows.
    totals = open_.groupBy("part").agg(F.sum("length").alias("tokens"))
    before = totals.selectExpr("part", "sum(tokens) OVER (ORDER BY part) - tokens AS before")
    laid = open_.join(F.broadcast(before), "part").withColumn("place", F.col("place") + F.col("before")).drop("before")
    cut = laid.select(*PIECE_FIELDS).mapInArrow(_cut_batches(window), PIECES)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return (
        pieces.where("ids IS NULL")
        .select(*columns, F.expr("2 * (part * 4294967296 + place)").alias("sequence_id"), "offset")
        .unionByName(cut.select(*columns, F.expr("2 * place + 1").alias("sequence_id"), "offset"))
    )
