"""A Merkle manifest of a table: one root, and for every row a proof that leads to it.

Rows become leaves, ordered within their group; runs of ``FANOUT`` nodes are
hashed into one until a single node, the group's root, remains. The groups'
roots are the leaves of one more tree. Tasks hash aligned blocks of leaves on
their own. Above the blocks a butterfly exchange does the rest: in each round,
``FANOUT`` blocks from neighbouring subtrees swap the roots of their subtrees
and each hashes their common parent. After the last round every block knows
the root and its whole upper proof, so nothing has to travel down again.

A repeated hash costs far less than a second pass over all leaves; the blocks
exchange a few hundred bytes each, and texts are read once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.shipping import ship_by_value

ship_by_value(__name__)

FANOUT = 8
LEVELS = 4
BLOCK = FANOUT**LEVELS
DIGITS = 64


def row_digest(*fields: str | Column) -> Column:
    """Hex digest of a row: each field is ``-`` if null, otherwise its UTF-8 byte count, a colon and its text."""
    parts = []
    for f in fields:
        text = (F.col(f) if isinstance(f, str) else f).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with a proof of :func:`build_manifest`.

    ``path`` has two digits a level: the node's place in its run and the run's length.
    """

    def step(state: Column, level: Column) -> Column:
        place = F.substring(path, 2 * level + 1, F.lit(1)).cast("int")
        others = F.substring(path, 2 * level + 2, F.lit(1)).cast("int") - 1
        left = F.substring(proof, state["at"], DIGITS * place)
        right = F.substring(proof, state["at"] + DIGITS * place, DIGITS * (others - place))
        node = F.sha2(F.concat(left, state["node"].cast("binary"), right), 256)
        return F.struct(node.alias("node"), (state["at"] + DIGITS * others).alias("at"))

    start = F.struct(leaf.alias("node"), F.lit(1).alias("at"))
    levels = F.sequence(F.lit(0), (F.length(path) / 2).cast("int") - 1)
    return F.when(F.length(path) == 0, leaf).otherwise(F.aggregate(levels, start, step)["node"])


def _levels(leaves: list[str], alone: bool) -> list[list[str]]:
    """The block's nodes from the leaves up: to its group's root if it is the only block, otherwise ``LEVELS`` levels."""
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= LEVELS:
        below = levels[-1]
        runs = ("".join(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _block_roots(batches):
    for b in batches:
        rows = b.column("rows")
        leaves, ends = rows.flatten().field("__leaf").to_pylist(), rows.offsets.to_pylist()
        first = ends[0]
        alone = [size <= BLOCK for size in b.column("size").to_pylist()]
        nodes = [_levels(leaves[x - first : y - first], one)[-1][0] for x, y, one in zip(ends, ends[1:], alone)]
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(nodes, pa.string())], [*b.schema.names, "node"])


def _prove(batches):
    """Each row of each block with its whole proof; the block's own comes with ``proof`` and ``path``."""
    for b in batches:
        for i in range(b.num_rows):
            rows = b.column("rows").slice(i, 1).flatten()
            levels = _levels(rows.field("__leaf").to_pylist(), b.column("size")[i].as_py() <= BLOCK)
            proofs, paths = [b.column("proof")[i].as_py()], [b.column("path")[i].as_py()]
            for level in levels[-2::-1]:
                above, turns, proofs, paths = proofs, paths, [], []
                for at in range(0, len(level), FANOUT):
                    run = level[at : at + FANOUT]
                    for place in range(len(run)):
                        proofs.append("".join(run[:place] + run[place + 1 :]) + above[at // FANOUT])
                        paths.append(f"{place}{len(run)}{turns[at // FANOUT]}")
            same = [pa.array([b.column(c)[i].as_py()] * len(rows), pa.string()) for c in ("subroot", "root")]
            made = [*same, pa.array([p.encode() for p in proofs], pa.binary()), pa.array(paths, pa.string())]
            yield pa.RecordBatch.from_arrays([rows.field("__row"), *made], ["row", "subroot", "root", "proof", "path"])


def _blocks(leaves: DataFrame, order: list[str], work_dir: str) -> tuple[DataFrame, int]:
    """Aligned blocks of each tree's leaves with their roots, and the number of blocks of the largest tree.

    ``leaves`` has ``__tree, __leaf, __row``. Its order is fixed by writing it,
    so a lost executor cannot number rows anew.
    """
    spark = leaves.sparkSession
    dealt = leaves.repartitionByRange("__tree", *order).sortWithinPartitions("__tree", *order, "__leaf")
    dealt.withColumn("__place", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/leaves")
    placed = spark.read.parquet(f"{work_dir}/leaves").withColumn("__part", F.shiftright("__place", 33))
    # A sorted partition holds each tree in one stretch; what the earlier partitions hold of it comes before.
    stretches = placed.groupBy("__part", "__tree").agg(F.count("*").alias("n"), F.min("__place").alias("first"))
    of_tree = Window.partitionBy("__tree")
    before = F.coalesce(F.sum("n").over(of_tree.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stretches.select("__part", "__tree", (before - F.col("first")).alias("shift"), F.sum("n").over(of_tree).alias("size"))
    ranked = placed.join(starts, ["__part", "__tree"]).withColumn("rank", F.col("__place") + F.col("shift"))
    rows = F.sort_array(F.collect_list(F.struct("rank", "__leaf", "__row"))).alias("rows")
    grouped = ranked.groupBy(F.col("__tree").alias("tree"), F.floor(F.col("rank") / BLOCK).alias("block"), "size").agg(rows)
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.schema.fields)
    grouped.mapInArrow(_block_roots, f"{kind}, node string").write.parquet(f"{work_dir}/blocks")
    blocks = spark.read.parquet(f"{work_dir}/blocks")
    return blocks, -(-(blocks.agg(F.max("size")).first()[0] or 0) // BLOCK)


def exchange(nodes: DataFrame, most: int) -> DataFrame:
    """``tree, block, root, proof, path`` of ``nodes`` (``tree, block, blocks, node``), where no tree has over ``most`` blocks.

    In round r a block meets those with the same place in the neighbouring
    subtrees of ``FANOUT ** r`` blocks. The last subtree of a tree may have
    fewer blocks; these then serve the missing places too.
    """
    nodes = nodes.withColumns({"proof": F.lit(""), "path": F.lit("")})
    width = 1
    while width < most:
        subtree = F.floor(F.col("block") / width)
        place, digit = F.col("block") % width, subtree % FANOUT
        held = F.least(F.lit(width), F.col("blocks") - subtree * width)
        served = F.when((digit == 0) | (held == width), F.array(place)).otherwise(F.sequence(place, F.lit(width - 1).cast("long"), held))
        sent = nodes.withColumns({"place": place, "digit": digit, "parent": F.floor(subtree / FANOUT), "lane": F.explode(served)})
        own = F.when(F.col("lane") == F.col("place"), F.struct("block", "proof", "path")).alias("own")
        met = sent.groupBy("tree", "blocks", "parent", "lane").agg(F.sort_array(F.collect_list(F.struct("digit", "node", own))).alias("run"))
        joined = F.concat_ws("", F.col("run.node"))
        each = met.select("tree", "blocks", "run", joined.alias("joined"), F.posexplode("run").alias("at", "member")).where("member.own IS NOT NULL")
        others = F.concat(F.expr(f"substring(joined, 1, {DIGITS} * at)"), F.expr(f"substring(joined, {DIGITS} * (at + 1) + 1)"))
        turn = F.concat(F.col("at").cast("string"), F.size("run").cast("string"))
        grows = F.col("blocks") > width  # the others have their root already
        nodes = each.select(
            "tree", F.col("member.own.block").alias("block"), "blocks",
            F.when(grows, F.sha2(F.col("joined").cast("binary"), 256)).otherwise(F.col("member.node")).alias("node"),
            F.concat("member.own.proof", F.when(grows, others).otherwise("")).alias("proof"),
            F.concat("member.own.path", F.when(grows, turn).otherwise("")).alias("path"),
        )
        width *= FANOUT
    return nodes.select("tree", "block", F.col("node").alias("root"), "proof", "path")


def _rooted(blocks: DataFrame, most: int) -> DataFrame:
    count = F.ceil(F.col("size") / BLOCK).alias("blocks")
    return exchange(blocks.select("tree", F.col("block").cast("long").alias("block"), count, "node"), most)


def build_manifest(rows: DataFrame, work_dir: str, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot, root, proof, path``.

    ``leaf`` is a column of hex digests (see :func:`row_digest`). Leaves ascend
    by ``order`` within their ``group``, nulls first, ties by digest; groups
    ascend by the bytes of their text, null first. ``proof`` holds the hex
    digests of all siblings from the leaf to the root, left to right within a
    run, and is empty for a lone row; :func:`fold_proof` follows it. Columns of
    the four names are replaced. An empty table gives an empty result.
    ``work_dir`` must be new.
    """
    made = ("subroot", "root", "proof", "path")
    kept = rows.drop(*made)
    # Groups get names that are never null and sort as asked.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("__tree")
    leaves = kept.select(tree, F.col(order).alias("__order"), F.col(leaf).alias("__leaf"), F.struct(*kept.columns).alias("__row"))
    blocks, most = _blocks(leaves, ["__order"], f"{work_dir}/groups")
    _rooted(blocks, most).write.parquet(f"{work_dir}/upper")
    upper = rows.sparkSession.read.parquet(f"{work_dir}/upper")

    subroots = upper.where("block = 0").select(F.lit("").alias("__tree"), F.col("root").alias("__leaf"), F.struct("tree").alias("__row"), "tree")
    tops, count = _blocks(subroots, ["tree"], f"{work_dir}/top")
    top = _proved(tops.join(_rooted(tops, count).withColumn("subroot", F.col("root")), ["tree", "block"]))
    top = top.select("row.tree", F.col("root").alias("top"), F.col("proof").cast("string").alias("onward"), F.col("path").alias("turns"))
    whole = upper.join(top, "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "onward").alias("proof"), F.concat("path", "turns").alias("path"),
    )
    return _proved(blocks.join(whole, ["tree", "block"])).select("row.*", *made)


def _proved(blocks: DataFrame) -> DataFrame:
    row = blocks.schema["rows"].dataType.elementType["__row"].dataType.simpleString()
    found = blocks.select("rows", "size", "subroot", "root", "proof", "path")
    return found.mapInArrow(_prove, f"row {row}, subroot string, root string, proof binary, path string")


def check_texts(docs: DataFrame, found: str, work_dir: str, text: str = "text") -> DataFrame:
    """Each document's place in the manifest and whether its text as ``found`` now still leads to the root.

    Returns ``doc_id, leaf, subroot, root, proof, folded_root, verified``.
    ``text`` is the text that the manifest was made of.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    digests = docs.select("doc_id", "lang", row_digest(*fields, text).alias("leaf"), row_digest(*fields, found).alias("found"))
    manifest = build_manifest(digests, work_dir, "lang", "doc_id")
    folded = manifest.withColumn("folded_root", fold_proof(F.col("found"), F.col("proof"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
