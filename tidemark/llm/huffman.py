"""Token ids as Huffman-coded blocks on shared storage.

The file format is a folder with two Parquet tables. ``codebook`` holds each
id's code length; the codes are canonical, so lengths alone define them.
``blocks`` holds, in ascending document order, independent blocks of whole
documents: their ids as one bit string plus the bit offset of every
``STRIDE``-th id, from which a reader decodes all stretches of a block side by
side with one table lookup per id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import read_definition, slices, worker_encoder
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

STRIDE = 256
BLOCK_TOKENS = 1 << 20
HEADER = "part long, block long, n_tokens long, doc_ids array<long>, doc_tokens array<long>"
RAW = f"{HEADER}, ids binary"
CODED = f"{HEADER}, start long, checkpoints array<int>, bits binary"


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Length of each symbol's code, at most ``limit``, with the smallest total for these counts (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaf = counts[order].astype(np.float64)
    kept, weights = [], leaf
    for _ in range(limit - 1):
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaf, pairs])
        rank = np.argsort(merged, kind="stable")
        kept.append(rank < len(leaf))
        weights = merged[rank]
    take = 2 * len(leaf) - 2
    for is_leaf in reversed(kept):
        leaves = int(is_leaf[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    lengths[order[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol; each is the previous one plus one, widened."""
    codes, code, before = np.zeros(len(lengths), np.uint64), 0, 0
    order = np.flatnonzero(lengths)
    order = order[np.lexsort((order, lengths[order]))]
    for s, n in zip(order.tolist(), lengths[order].tolist()):
        code <<= n - before
        codes[s], before = code, n
        code += 1
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and code length for every value of the next ``width`` bits."""
    width = int(max(lengths.max(initial=1), 1))
    order = np.flatnonzero(lengths)
    order = order[np.lexsort((order, lengths[order]))]
    symbols = np.zeros(1 << width, np.uint32)
    filled = np.repeat(order, 1 << (width - lengths[order]))
    symbols[: len(filled)] = filled
    return symbols, lengths[symbols], width


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit string of ``ids`` and the bit offset of every ``STRIDE``-th of them."""
    if len(ids) == 0:
        return b"", np.zeros(0, np.int32)
    n = lengths[ids]
    ends = np.cumsum(n)
    starts = ends - n
    word, shift = starts >> 5, (64 - (starts & 31) - n).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    joined = np.bitwise_or.reduceat(codes[ids] << shift, first)
    words = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
    words[word[first]] = joined >> np.uint64(32)
    words[word[first] + 1] |= joined & np.uint64(0xFFFFFFFF)
    return words.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], starts[::STRIDE].astype(np.int32)


def decode_block(bits: bytes, checkpoints: np.ndarray, total: int, table: tuple) -> np.ndarray:
    """The ids of a block: every stretch between checkpoints advances by one table lookup per step."""
    symbols, lengths, width = table
    data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
    at = checkpoints.astype(np.int64)
    out = np.zeros((len(at), STRIDE), np.uint32)
    window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    last = len(window) - 1
    for i in range(min(STRIDE, total)):
        byte = np.minimum(at >> 3, last)
        s = (window[byte] << (at & 7).astype(np.uint32)) >> np.uint32(32 - width)
        out[:, i] = symbols[s]
        at += lengths[s]
    return out.reshape(-1)[:total]


def _raw_blocks(definition, end_id: int):
    def run(batches):
        from pyspark import TaskContext

        encoder, part, block = worker_encoder(definition.value), TaskContext.get().partitionId(), 0
        for some in slices(batches):
            if some.num_rows:
                flat, bounds = encoder.ids(some.column(1))
                ids = np.insert(flat, bounds[1:], end_id).astype("<u4")
                counts = np.diff(bounds) + 1
                # A block ends after the document that brings it to BLOCK_TOKENS.
                groups = np.cumsum(counts) // BLOCK_TOKENS
                cuts = np.append(np.flatnonzero(np.diff(groups, prepend=0)), some.num_rows)
                doc, tok = 0, 0
                for end in cuts.tolist():
                    if end == doc:
                        continue
                    n = int(counts[doc:end].sum())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([part]), pa.array([block]), pa.array([n]),
                            pa.array([some.column(0)[doc:end].to_pylist()], pa.list_(pa.int64())),
                            pa.array([counts[doc:end]], pa.list_(pa.int64())),
                            pa.array([ids[tok : tok + n].tobytes()], pa.binary()),
                        ],
                        ["part", "block", "n_tokens", "doc_ids", "doc_tokens", "ids"],
                    )
                    doc, tok, block = end, tok + n, block + 1

    return run


def _count_ids(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            seen = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            seen[: len(total)] += total
            total = seen
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _code_blocks(book):
    def run(batches):
        lengths = book.value
        codes = canonical_codes(lengths)
        for batch in batches:
            for r in range(batch.num_rows):
                row = batch.slice(r, 1)
                bits, marks = encode_block(np.frombuffer(row.column("ids")[0].as_buffer(), "<u4"), lengths, codes)
                kept = [row.column(c) for c in ("part", "block", "n_tokens", "doc_ids", "doc_tokens", "start")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array([marks], pa.list_(pa.int32())), pa.array([bits], pa.binary())],
                    ["part", "block", "n_tokens", "doc_ids", "doc_tokens", "start", "checkpoints", "bits"],
                )

    return run


def write_tokens(
    docs: DataFrame, tokenizer_path: str, out_dir: str, work_dir: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode whole texts (null: empty), each followed by ``end_id``, into ``out_dir`` in ascending ``doc_id`` order.

    Null ids come first and repeated rows stay repeated; an empty table writes
    an empty codebook and no blocks. Both folders must be new. The ids are
    first written to ``work_dir``, since codes need the counts of all of them.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    sent = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(_raw_blocks(sent, end_id), RAW).write.option("compression", "zstd").parquet(f"{work_dir}/ids")

    raw = spark.read.schema(RAW).parquet(f"{work_dir}/ids")
    counts = raw.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)  # at most one row per vocabulary entry
    by_id[counts["id"]] = counts["n"]
    lengths = code_lengths(by_id, max(16, int(np.count_nonzero(by_id)).bit_length()))
    used = np.flatnonzero(lengths)
    book = spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, length long")
    book.coalesce(1).write.parquet(f"{out_dir}/codebook")

    ordered = raw.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # one row per task
    before = ordered.selectExpr("part", "sum(tokens) OVER (ORDER BY part) - tokens AS before")
    inside = raw.select("part", "block", "n_tokens").selectExpr(
        "part", "block", "sum(n_tokens) OVER (PARTITION BY part ORDER BY block) - n_tokens AS inside"
    )
    starts = inside.join(before, "part").selectExpr("part", "block", "inside + before AS start")
    raw.join(F.broadcast(starts), ["part", "block"]).mapInArrow(
        _code_blocks(spark.sparkContext.broadcast(lengths)), CODED
    ).write.option("compression", "zstd").parquet(f"{out_dir}/blocks")


def read_tokens(spark: SparkSession, out_dir: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` (little-endian 32-bit) of every document written to ``out_dir``."""
    book = spark.read.schema("id long, length long").parquet(f"{out_dir}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.int64)
    lengths[book["id"]] = book["length"]
    sent = spark.sparkContext.broadcast(lengths)

    def run(batches):
        table = decoding_table(sent.value)
        for batch in batches:
            for r in batch.to_pylist():
                ids = decode_block(r["bits"], np.array(r["checkpoints"], np.int32), r["n_tokens"], table).astype("<u4")
                ends = np.cumsum(r["doc_tokens"])
                begins = ends - r["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(r["doc_ids"], pa.int64()), pa.array(begins + r["start"]), pa.array(r["doc_tokens"]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(CODED).parquet(f"{out_dir}/blocks")
    return blocks.select("doc_ids", "doc_tokens", "n_tokens", "start", "checkpoints", "bits").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )
