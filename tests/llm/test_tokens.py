"""Token operators against the libraries themselves."""

import random
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.helpers import ODD_TEXTS, docs, tokenizer, work
from tidemark.llm import tokens
from tidemark.llm.byte_bpe import SPLIT, ByteBpe, decode_ids, encode_texts
from tidemark.llm.huffman import canonical_codes, code_lengths, decode_block, decoding_table, encode_block, read_tokens, write_tokens
from tidemark.llm.packing import Windows, pack_documents
from tidemark.llm.token_counts import CACHE, count_tokens
from tidemark.llm.tokens import Encoder, worker_encoder, worker_state

PIECES = [*"abAB19.,'s é漢\n\t\r", "  ", " ", "'ll", "\x85", "\x1c", "　", "́", "İ", "ſ", "Σ", "<|endoftext|>", "\x00"]


def random_texts(n=3000):
    rng = random.Random(5)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(14))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_bulk_ids_equal_the_library(name):
    with open(tokenizer(name), encoding="utf-8") as f:
        encoder = Encoder(f.read(), max_bytes=100_000)
    texts = random_texts() + [t or "" for t in ODD_TEXTS.values()]
    for _ in range(2):  # the second time the table was emptied
        ids, bounds = encoder.ids(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


def test_texts_are_cut_where_the_pattern_cuts_their_strings():
    letters = [*"abzAZ.,%\n 9'", "\n\n", " ", "À", "Ö", "×", "Ø", "÷", "ø", "į", "İ", "ı", "ɏ", "ɐ", "é", "漢", "\x80", "п"]
    rng = random.Random(3)
    texts = [t for t in ("".join(rng.choice(letters) for _ in range(rng.randrange(12))) for _ in range(5000)) if t]
    expected = []
    for text in texts:
        head, *others = text.split(" ")
        for string in [head, *(" " + o for o in others)]:
            expected += tokens.PIECE.findall(string) if tokens.PIECES.fullmatch(string) else [string] if string else []
    found = []
    for text in (t.encode() for t in texts):
        starts = tokens.piece_starts(np.frombuffer(text, np.uint8), np.zeros(1, np.int64)).tolist()
        found += [text[a:b].decode() for a, b in zip(starts, [*starts[1:], len(text)])]
    assert found == expected


def test_the_table_holds_pieces_not_their_combinations():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    encoder.ids(pa.array([" ".join(f"{v},{w}" for w in words) for v in words]))
    assert len(encoder.rows) <= 3 * len(words) + 1  # 10,000 strings


def test_the_table_of_strings_stays_within_its_bytes():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = Encoder(f.read(), max_bytes=4 << 20)
    rng, most, cleared = random.Random(2), 0, 0
    for _ in range(30):
        before = len(encoder.rows)
        encoder.counts(pa.array([" ".join(f"w{rng.randrange(10**9)}" for _ in range(50)) for _ in range(40)]))
        cleared += len(encoder.rows) < before
        strings = sum(map(sys.getsizeof, encoder.rows)) + sys.getsizeof(encoder.rows)
        arrays = encoder.first.nbytes + encoder.count.nbytes + encoder.pool.nbytes
        most = max(most, strings + arrays)
    assert cleared and most < 8 << 20  # the limit and what one batch adds


def test_a_worker_keeps_one_encoder():
    definitions = []
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(tokenizer(name), encoding="utf-8") as f:
            definitions.append(f.read())
    first = worker_encoder(definitions[0])
    assert worker_encoder(definitions[0]) is first
    second = worker_encoder(definitions[1])
    assert second is not first and [e for _, e in [worker_state()["encoder"]]] == [second]


def test_segment_tree_merges_equal_tiktoken():
    with open(tokenizer("byte_bpe_multi_50k.tiktoken"), encoding="utf-8") as f:
        bpe = ByteBpe(f.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = random_texts() + [t or "" for t in ODD_TEXTS.values()]
    ids, bounds = bpe.ids(pa.array(texts))
    for i, text in enumerate(texts):
        own = ids[bounds[i] : bounds[i + 1]]
        assert own.tolist() == library.encode_ordinary(text), text[:50]
        assert bpe.decode(own) == text.encode()


def test_byte_bpe_round_trip(spark):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    rows = decode_ids(encode_texts(docs(spark, [*ODD_TEXTS.items(), (None, "no id"), (1, "again")]), path), path).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for r in rows:
        assert r["decoded"].decode() in {ODD_TEXTS.get(r["doc_id"]) or "", "no id", "again"}
    assert encode_texts(docs(spark, {}), path).count() == 0


def test_huffman_codes_are_optimal_within_the_limit():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    free, tight = code_lengths(counts, 16), code_lengths(counts, 4)
    assert free.max() == 9 and tight.max() == 4 and free[0] == 0
    for lengths in (free, tight):
        assert sum(2.0 ** -int(n) for n in lengths if n) == 1.0
        codes = [format(int(c), f"0{n}b") for c, n in zip(canonical_codes(lengths), lengths) if n]
        assert not any(a != b and b.startswith(a) for a in codes for b in codes)
    assert code_lengths(np.array([0, 7]), 16).tolist() == [0, 1]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_huffman_block_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.05, n), 400).astype(np.uint32)
    lengths = code_lengths(np.bincount(ids, minlength=401), 16)
    bits, marks = encode_block(ids, lengths, canonical_codes(lengths))
    assert decode_block(bits, marks, n, decoding_table(lengths)).tolist() == ids.tolist()


def test_token_files_hold_every_document_in_order(spark, scratch):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    out = work(scratch)
    write_tokens(docs(spark, ODD_TEXTS), tokenizer("byte_bpe_50k.json"), out, work(scratch))
    start = 0
    for r in read_tokens(spark, out).orderBy("start").collect():
        ids = library.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)
    empty = work(scratch)
    write_tokens(docs(spark, {}), tokenizer("byte_bpe_50k.json"), empty, work(scratch))
    assert read_tokens(spark, empty).count() == 0


def test_counts_come_from_the_cache_when_it_has_them(spark, scratch):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    cache = work(scratch)
    table = docs(spark, ODD_TEXTS).selectExpr("*", "'x' AS content", "0 AS tokenizer")
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in ODD_TEXTS.items()}
    for _ in range(2):
        counted = count_tokens(table, tokenizer("byte_bpe_50k.json"), cache)
        assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == expected
        stored = spark.read.schema(CACHE).parquet(cache)
        assert stored.count() == len({t or "" for t in ODD_TEXTS.values()})
    assert count_tokens(docs(spark, {}), tokenizer("byte_bpe_50k.json"), cache).count() == 0


def test_sum_of_squares_rule():
    """Each choice leaves the smallest sum of squared level counts."""
    rng, w = random.Random(1), 12
    windows = Windows(w)
    for _ in range(300):
        size, n = rng.randrange(1, w), windows.level_counts.copy()
        options = []
        for level in [0, *[h for h in range(1, w - size + 1) if n[h]]]:
            after = n.copy()
            after[level] -= level > 0
            after[level + size] += level + size < w
            options.append((after**2).sum())
        windows.place(size, None)
        assert (windows.level_counts**2).sum() == min(options)


def test_packing_places_every_token_once(spark, scratch):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    table = docs(spark, ODD_TEXTS).repartition(4)
    pieces = pack_documents(table, tokenizer("word_bpe_49k.json"), work(scratch), end_id=2, window=64).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array(library.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (own.start == own.length.cumsum() - own.length).all() and own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    assert set(pieces.doc_id) == set(ODD_TEXTS)
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert all((s.offset == s.length.cumsum() - s.length).all() for _, s in filled)
    assert (filled.length.sum() < 64).sum() <= 1 and filled.length.sum().max() == 64
    assert pack_documents(docs(spark, {}), tokenizer("word_bpe_49k.json"), work(scratch), end_id=2).count() == 0


