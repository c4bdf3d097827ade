"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import ODD_TEXTS, docs, words, work
from tidemark.llm.exact_dedup import drop_duplicates, index_texts, mark_duplicates, split_directory
from tidemark.llm.near_dedup import LEAST, LeastShingles, near_duplicates


def test_directory_splits_only_overfull_buckets():
    # Eight 3-bit prefixes; the first half is crowded, most of all prefix 0.
    counts = {0: 10, 1: 4, 2: 3, 3: 2, 4: 1, 6: 1}
    assert sorted(split_directory(counts, 3, 6)) == [(1, 1), (2, 1), (3, 0), (3, 1)]
    assert split_directory(counts, 3, 100) == [(0, 0)]
    assert split_directory({}, 3, 1) == [(0, 0)]


@pytest.mark.parametrize("bucket_keys", [1, 1_000_000])
def test_exact_duplicates(spark, scratch, bucket_keys):
    texts = ODD_TEXTS | {20: "a b c", 21: "a  b\tc", 22: "ab c\n\n", 23: "A b c", 24: "a b c", 25: "abc"}
    table = docs(spark, texts).selectExpr("*", "1 AS key", "2 AS kept", "3 AS bucket")
    found = {r["doc_id"]: r for r in mark_duplicates(table, work(scratch), bucket_keys=bucket_keys).collect()}
    normal = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    assert len(found) == len(texts)
    for i, r in found.items():
        group = [j for j in texts if normal[j] == normal[i]]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), i == keep)
        assert r["text_sha256"] == hashlib.sha256(normal[i].encode()).hexdigest()
        assert (r["key"], r["bucket"]) == (1, 3)


def test_exact_duplicates_of_odd_rows(spark, scratch):
    rows = [(None, "same"), (5, "same"), (5, "same"), (None, "alone")]
    found = [(r["doc_id"], r["text"], r["kept"]) for r in mark_duplicates(docs(spark, rows), work(scratch)).collect()]
    assert sorted(found, key=repr) == [(5, "same", True), (5, "same", True), (None, "alone", True), (None, "same", False)]
    assert mark_duplicates(docs(spark, {}), work(scratch)).count() == 0


def test_different_texts_with_one_key_are_chained(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidemark.llm.exact_dedup.F.xxhash64", lambda column: F.char_length(column).cast("long"))
    rows = [(1, "ab"), (2, "a b"), (3, "cd"), (4, "c"), (5, "dc"), (6, "cd")]
    index = {r["key"]: sorted((c["keep_id"], c["group_size"]) for c in r["chain"]) for r in index_texts(docs(spark, rows), work(scratch)).collect()}
    assert index == {2: [(2, 2), (3, 2), (5, 1)], 1: [(4, 1)]}
    found = mark_duplicates(docs(spark, rows), work(scratch))
    assert {r["doc_id"]: r["keep_id"] for r in found.collect()} == {1: 2, 2: 2, 3: 3, 4: 4, 5: 5, 6: 3}


def test_one_row_of_equal_texts_stays(spark, scratch):
    rows = [(5, "same"), (5, "same"), (7, "sa me"), (7, "other"), (None, "alone"), (None, "other"), (8, None), (9, " ")]
    table = docs(spark, rows).selectExpr("*", "'mine' AS kept", "doc_id AS id")
    left = drop_duplicates(table, work(scratch))
    assert left.columns == table.columns
    assert sorted(((r["doc_id"], r["text"], r["kept"]) for r in left.collect()), key=repr) == [
        (7, "other", "mine"), (7, "sa me", "mine"), (9, " ", "mine"), (None, "alone", "mine"),
    ]
    assert drop_duplicates(docs(spark, {}), work(scratch)).count() == 0


def brute_force(texts, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    names = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = {k: low if n == high else n for k, n in names.items()}
    return {i: (len(sets[i]), names[i]) for i in sets}


def test_near_duplicates(spark, scratch):
    rng, texts = random.Random(2), dict(ODD_TEXTS)
    texts |= {10: "Three short WORDS", 11: "three short words", 12: "three short", 13: "\n\t "}
    base = words(1, 120)
    for i in range(100, 160):  # one family whose members differ by none to twelve words
        own = list(base)
        for _ in range(rng.randrange(13)):
            own[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(own)
    passage = " ".join(words(3, 30))
    texts |= {i: " ".join([*words(i, 60), passage]) for i in range(200, 230)}
    found = near_duplicates(docs(spark, texts), work(scratch), percent=85).collect()
    assert {r["id"]: (r["words"], r["component"]) for r in found} == brute_force(texts, 85)


@pytest.mark.parametrize("size", [100, 20 * LEAST])
def test_least_shingles_keep_linked_pairs_only(size):
    shingles = np.random.default_rng(5).integers(0, 2**64, 2 * size, np.uint64)
    # Similarity with the first set: 1, 0.9, 0.85, 0.6 and 0.
    shifts = [0, size // 19, size * 3 // 37, size // 4, size]
    sets = [np.unique(shingles[a : a + size]) for a in shifts]
    least = LeastShingles([s[:LEAST].tobytes() for s in sets], np.array(list(map(len, sets))))
    assert least.alike(0, np.arange(1, 5), 0.85).tolist() == [True, True, False, False]
    assert least.alike(0, np.arange(0), 0.85).tolist() == []


def test_near_duplicates_of_odd_rows(spark, scratch):
    found = near_duplicates(docs(spark, [(None, "a b"), (3, "a b"), (3, "a b"), (4, None)]), work(scratch)).collect()
    assert sorted((r["id"], r["words"], r["component"]) for r in found) == [(3, 1, 3), (4, 0, 4)]
    assert near_duplicates(docs(spark, {}), work(scratch)).count() == 0
