"""The manifest against a plain recursive tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import DOCS, ODD_TEXTS, work
from tidemark.llm import merkle
from tidemark.llm.merkle import build_manifest, check_texts, exchange, row_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root and each node's proof."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, i in enumerate(at):
            run = runs[i // 8]
            proofs[leaf] += "".join(run[: i % 8] + run[i % 8 + 1 :])
        nodes, at = [h(*run) for run in runs], [i // 8 for i in at]
    return nodes[0], proofs


def plain(rows):
    """doc_id -> leaf, subroot, root, proof."""
    def part(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    leaves = {r[0]: h(*map(part, (r[0], r[3], r[2], r[4], r[1]))) for r in rows}
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted(r[0] for r in rows if r[2] == lang) for lang in langs}
    found = {lang: climb([leaves[i] for i in ids]) for lang, ids in trees.items()}
    root, upper = climb([found[lang][0] for lang in langs])
    return {
        i: (leaves[i], found[lang][0], root, proof + above)
        for lang, above in zip(langs, upper) for i, proof in zip(trees[lang], found[lang][1])
    }


@pytest.mark.parametrize("levels,sizes", [(4, (30, 1, 8)), (1, (700, 9, 1)), (1, (64, 65, 520)), (2, (5, 64, 4100))])
def test_manifest_equals_a_plain_tree(spark, scratch, monkeypatch, levels, sizes):
    """Few leaves to a block give several rounds of exchange; shipped code reads the patched sizes."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    texts = list(ODD_TEXTS.values())
    langs = [lang for lang, n in zip((None, "de", "Ünï"), sizes) for _ in range(n)]
    rows = [(i * 7 - 50, texts[i % 4], lang, None if i % 5 else "web", i) for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, DOCS).withColumn("now", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    want = plain(rows)
    got = check_texts(table.repartition(5), "now", work(scratch)).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"].decode()) for r in got} == want
    assert len(got) == len(rows)
    for r in got:
        text = next(x[1] for x in rows if x[0] == r["doc_id"])
        changed = r["doc_id"] % 3 == 0 and text and text.upper() != text
        assert r["verified"] is (not changed) and (r["folded_root"] == r["root"]) is r["verified"]


def test_odd_tables(spark, scratch):
    empty = spark.createDataFrame([], DOCS).withColumn("leaf", row_digest("doc_id"))
    assert build_manifest(empty, work(scratch), "lang", "doc_id").count() == 0
    one = spark.createDataFrame([(1, "a", None, None, 1)], DOCS).selectExpr("*", "'x' AS tree", "'y' AS root", "'z' AS rows")
    (r,) = build_manifest(one.withColumn("leaf", row_digest("doc_id", "text")), work(scratch), "lang", "doc_id").collect()
    assert r["root"] == r["leaf"] == h("1:1", "1:a") and r["proof"] == b"" and (r["tree"], r["rows"]) == ("x", "z")
    same = spark.createDataFrame([(None, "a", "de", None, 1)] * 3 + [(2, None, "de", None, 1)], DOCS)
    found = build_manifest(same.withColumn("leaf", row_digest("doc_id", "text")), work(scratch), "lang", "doc_id")
    assert found.count() == 4 and found.select("root").distinct().count() == 1


def test_a_lone_block_serves_all_places(spark):
    """513 blocks: the last has to meet each of the 512 others' places."""
    nodes = [h(str(i)) for i in range(513)]
    table = spark.createDataFrame([("t", i, 513, n) for i, n in enumerate(nodes)], "tree string, block long, blocks long, node string")
    root, proofs = climb(nodes)
    got = exchange(table, 513).collect()
    assert {(r["block"], r["root"], r["proof"]) for r in got} == {(i, root, p) for i, p in enumerate(proofs)}
    assert len(got) == 513
