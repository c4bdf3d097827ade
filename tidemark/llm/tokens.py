"""Bulk encoding of whole texts with a ``tokenizers`` file inside Spark tasks.

A text is cut at single spaces, which every supported tokenizer treats as a
word boundary; each distinct cut string is encoded once per Python worker and
the ids of a text are gathered from that table with numpy. The ids equal
``Tokenizer.encode(text, add_special_tokens=False).ids`` of the whole text.
Texts where a cut could change the result (runs of white space around a
space, special-token strings) are encoded whole.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.shipping import ship_by_value

ship_by_value(__name__)

WHITE = "\t-\r \\x85\\xa0  -     　"
WHOLE = f"[{WHITE.replace('x85', 'x{85}').replace('xa0', 'x{a0}')}] ([{WHITE.replace('x85', 'x{85}').replace('xa0', 'x{a0}')}]|$)|<[|]"
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
MARKS = ".,;:!?|*$%&"
#: Strings made of these pieces are encoded piece by piece: tokenizers never join letters with marks or line ends.
PIECE = re.compile(f" ?[{LETTERS}]++| ?[{MARKS}]++|\n(?!\n)")
WORD = re.compile(f" [{LETTERS}]+")
PIECES = re.compile(f"(?:{PIECE.pattern})++")

# What each byte of UTF-8 text belongs to. LETTERS begin with the bytes C3 to C9; three of those and the end of C9 are not in it.
LETTER, MARK, LINE, OTHER = range(4)
BYTE_KINDS = np.full(256, OTHER, np.uint8)
BYTE_KINDS[[b for b in range(128) if chr(b).isalpha()]] = LETTER
BYTE_KINDS[0x80:0xC0] = BYTE_KINDS[0xC3:0xCA] = LETTER
BYTE_KINDS[[ord(c) for c in MARKS]] = MARK
BYTE_KINDS[ord("\n")] = LINE


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces of UTF-8 texts begin, which lie end to end in ``data`` and begin at ``texts``.

    A string begins at each text and at each space. One made of ``PIECES`` is
    cut into them, any other is a piece as it is.
    """
    kind = BYTE_KINDS[data]
    lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC9))
    pair = data[lead].astype(np.uint16) << 8 | data[lead + 1]
    kind[lead[np.isin(pair, (0xC397, 0xC3B7, 0xC4B0)) | (pair >= 0xC990)]] = OTHER
    starts = data == ord(" ")
    other = kind == OTHER
    other &= ~starts
    # A line end after a space or before another line end makes no piece.
    line = kind == LINE
    other[:-1] |= line[:-1] & line[1:]
    other[1:] |= starts[:-1] & line[1:]
    inner = np.append(False, (kind[1:] != kind[:-1]) & ~starts[:-1])
    starts[texts] = True
    string = np.cumsum(starts, dtype=np.int32) - 1
    uncut = np.zeros(string[-1] + 1, bool)
    uncut[string[other]] = True
    inner = np.flatnonzero(inner)
    starts[inner[~uncut[string[inner]]]] = True
    return np.flatnonzero(starts)


#: A string's header, its hash table slot and its row number.
ENTRY_BYTES = 170


def worker_state() -> dict:
    """A dict that lives as long as the Python worker.

    Code shipped by value gets fresh module globals in every task; tables worth
    keeping between tasks are held here instead.
    """
    return sys.modules.setdefault("_tidemark_worker", types.ModuleType("_tidemark_worker")).__dict__


def slices(batches, column: int = 1, size: int = 4 << 20):
    """Record batches cut to about ``size`` bytes of text, so memory does not follow the row count or text length."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(lengths.astype(np.int64)) // size
        cuts = np.flatnonzero(np.diff(groups)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:  # taken, not sliced: some string functions of pyarrow misread arrays with an offset
                yield batch.take(pa.array(np.arange(a, b)))
        pa.default_memory_pool().release_unused()


class IdTable:
    """Ids of already encoded strings, from which whole texts are put together.

    Subclasses say how a string splits into pieces that are encoded on their
    own (``split``) and what a piece's ids are (``encode``). ``max_bytes`` bounds
    the table, strings included: it is emptied before a batch that finds it
    larger, so a worker's memory does not grow with the number of texts.
    """

    def __init__(self, max_bytes: int = 64 << 20):
        self.max_bytes = max_bytes
        self.clear()

    def held_bytes(self) -> int:
        """About what the table takes: its arrays, and each string with its entry."""
        return self.letters + ENTRY_BYTES * len(self.rows) + self.first.nbytes + self.count.nbytes + self.pool.nbytes

    def split(self, strings: list[str]) -> dict[str, list[str]]:
        raise NotImplementedError

    def encode(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pieces in any order, all their ids in that order, and the number of ids of each."""
        raise NotImplementedError

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.letters = 0
        self.first = np.zeros(1 << 12, np.int64)
        self.count = np.zeros(1 << 12, np.int64)
        self.pool = np.zeros(1 << 14, np.uint32)
        self.used = 0

    def _add(self, strings: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        if not strings:
            return
        n, m = len(self.rows), len(strings)
        if n + m > len(self.first):
            size = 2 * (n + m)
            self.first, self.count = (np.concatenate([a[:n], np.zeros(size - n, np.int64)]) for a in (self.first, self.count))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.pool[self.used : self.used + len(ids)] = ids
        self.first[n : n + m] = self.used + np.cumsum(counts) - counts
        self.count[n : n + m] = counts
        self.used += len(ids)
        self.rows.update(zip(strings, range(n, n + m)))
        self.letters += sum(map(len, strings))

    def _gather(self, rows: np.ndarray) -> np.ndarray:
        """The ids of these table rows, one after another."""
        count = self.count[rows]
        ends = np.cumsum(count)
        if len(ends) == 0:
            return np.zeros(0, np.uint32)
        return self.pool[np.repeat(self.first[rows] - ends + count, count) + np.arange(ends[-1])]

    def lookup(self, strings: list[str]) -> np.ndarray:
        """Row of each string in the table; strings not there yet are encoded."""
        new = [s for s in dict.fromkeys(strings) if s not in self.rows]
        if new:
            cut = self.split(new)
            pieces = [p for p in dict.fromkeys(p for ps in cut.values() for p in ps) if p not in self.rows]
            if pieces:
                self._add(*self.encode(pieces))
            joined = [s for s in new if s not in self.rows]
            if joined:
                rows = np.fromiter((self.rows[p] for s in joined for p in cut[s]), np.int64)
                parts = np.fromiter((len(cut[s]) for s in joined), np.int64, len(joined))
                total = np.append(0, np.cumsum(self.count[rows]))
                ends = np.cumsum(parts)
                self._add(joined, self._gather(rows) if len(rows) else np.zeros(0, np.uint32), total[ends] - total[ends - parts])
        return np.fromiter(map(self.rows.__getitem__, strings), np.int64, len(strings))

    def parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Table row of every part of every text, and the offsets of each text's parts."""
        if self.held_bytes() > self.max_bytes:
            self.clear()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, WHOLE)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        offsets = cut.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        coded = cut.flatten().dictionary_encode()
        rows = self.lookup([" " + s for s in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        heads = pc.list_element(cut, 0)
        rows[offsets[:-1]] = self.lookup(pc.if_else(whole, texts, heads).to_pylist())
        return rows, offsets

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        if len(texts) == 0:
            return np.zeros(0, np.int64)
        rows, offsets = self.parts(texts)
        return np.diff(np.append(0, np.cumsum(self.count[rows]))[offsets])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the offsets of each text's ids."""
        if len(texts) == 0:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        rows, offsets = self.parts(texts)
        return self._gather(rows), np.append(0, np.cumsum(self.count[rows]))[offsets]


class Encoder(IdTable):
    """Ids as a ``tokenizers`` definition gives them."""

    def __init__(self, definition: str, **options):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(**options)
        self.tokenizer = Tokenizer.from_str(definition)
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.ends = np.array([n.endswith("</w>") for n in names])
        self.starts = np.array([n.startswith("Ġ") for n in names])

    def parts(self, texts):
        """As in any table, but texts are cut into pieces at once, without a table row for each string between spaces."""
        if self.held_bytes() > self.max_bytes:
            self.clear()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, WHOLE)
        cut = pc.if_else(whole, "", texts)
        bounds = np.frombuffer(cut.buffers()[1], np.int64)[: len(cut) + 1]
        rows, offsets = np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        if bounds[-1]:
            data = cut.buffers()[2]
            starts = piece_starts(np.frombuffer(data, np.uint8)[: bounds[-1]], bounds[:-1][np.diff(bounds) > 0])
            ends = pa.py_buffer(np.append(starts, bounds[-1]))
            coded = pa.LargeStringArray.from_buffers(len(starts), ends, data).dictionary_encode()
            pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
            if new := [p for p in pieces if p not in self.rows]:
                self._add(*self.encode(new))
            rows = np.fromiter(map(self.rows.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
            offsets = np.searchsorted(starts, bounds)
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(at):
            rows = np.insert(rows, offsets[at], self.lookup(texts.take(pa.array(at)).to_pylist()))
            offsets = offsets + np.searchsorted(at, np.arange(len(offsets)))
        return rows, offsets

    def split(self, strings):
        return {s: PIECE.findall(s) if PIECES.fullmatch(s) else [s] for s in strings}

    def encode(self, pieces):
        """Words (one space and letters) are encoded as running text and cut at their marks, the rest one by one."""
        words, rest = [], []
        for p in pieces:
            (words if WORD.fullmatch(p) else rest).append(p)
        ids, counts = self._each(rest)
        if words:
            lines = ["".join(words[i : i + 256]) for i in range(0, len(words), 256)]
            run = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            at = np.flatnonzero(self.starts[run] if self.starts[run[0]] else np.append(True, self.ends[run[:-1]]))
            run, n = (run, np.diff(np.append(at, len(run)))) if len(at) == len(words) else self._each(words)
            ids, counts = np.concatenate([run, ids]), np.concatenate([n, counts])
        return words + rest, ids, counts

    def _each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for f in found for i in f), np.uint32, counts.sum()), counts


def worker_encoder(definition: str, kind: type[IdTable] = Encoder) -> IdTable:
    """This worker's encoder for a tokenizer definition, kept until a task needs another."""
    state, key = worker_state(), kind.__name__ + hashlib.sha256(definition.encode()).hexdigest()
    held, encoder = state.pop("encoder", (None, None))
    if held != key:
        encoder = None  # freed before the next one is built
        encoder = kind(definition)
    state["encoder"] = key, encoder
    return encoder


def read_definition(tokenizer_path: str) -> str:
    """The text of a ``tokenizers`` JSON file; its size is that of a vocabulary, so tasks get it by broadcast."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()
