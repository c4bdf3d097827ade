"""Personal data: fixed formats first, then identifiers found by the contexts they share.

Emails, IP addresses, card and phone numbers of fixed form are the seeds. The
word in front of an identifier-like string, with the signs between them, is a
candidate pattern (``at``, ``id=``, ``token: "``). Spark scores the graph of
patterns and instances in turns. An instance is as good as its patterns and
as its shape: the share of seeds among all strings of that shape. A pattern
is as good as its instances, less its uses in front of ordinary words, so
that ``the`` is no pattern however many numbers follow it. Strings behind
confident patterns are reported too, also where no seed ever stood.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

KINDS = ["email", "ip", "card", "phone", "id"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
#: An identifier: a whole run of six or more letters, digits and joining signs, with a digit among them.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{6,}+")
#: Signs between a word and what follows it, and every use of a word with one to four of them.
SIGNS = " :=#\"'"
USES = re.compile(rf"(?<![^\W\d_])[^\W\d_]++[{SIGNS}]{{1,4}}+(?![{SIGNS}])")
#: Different uses that a task counts before it passes them on.
MOST_USES = 200_000


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def emails(text: str):
    """Leftmost matches of local part, ``@`` and dotted domain, found from the ``@`` so that long words cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed formats, by kind and start; positions are code points, the end exclusive."""
    found = [("email", a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = DIGITS.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(DIGITS.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def use_before(text: str, start: int) -> str:
    """The match of ``USES`` that ends at a position, empty if there is none."""
    end = start
    while end and text[end - 1] in SIGNS and start - end < 5:
        end -= 1
    first = end
    while first and text[first - 1].isalnum() and not text[first - 1].isdecimal():
        first -= 1
    return text[first:start] if first < end < start < end + 5 else ""


def pattern_of(use: str) -> str:
    """The word without case and the signs, with one ``_`` for any white space."""
    word = use.rstrip(SIGNS)
    signs = use[len(word) :]
    return instance_of(word) + "".join(signs.split()) + ("_" if " " in signs else "")


def instance_of(found: str) -> str:
    """What tells distinct instances apart: the string without case, or its digest if that is shorter."""
    value = found.lower()
    return value if len(value) <= 128 else hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
HIT = pa.struct([*SPAN, ("value", pa.string()), ("pattern", pa.string())])
USE = pa.struct([("pattern", pa.string()), ("n", pa.int64())])
FOUND = (
    "row string, base array<struct<kind string, start int, end int>>, "
    "hits array<struct<kind string, start int, end int, value string, pattern string>>, uses array<struct<pattern string, n long>>"
)


def _found(rows, base, hits, uses) -> pa.RecordBatch:
    columns = [pa.array(rows, pa.string()), pa.array(base, pa.list_(SPAN)), pa.array(hits, pa.list_(HIT)), pa.array(uses, pa.list_(USE))]
    return pa.RecordBatch.from_arrays(columns, ["row", "base", "hits", "uses"])


def _ordinary(uses: Counter) -> pa.RecordBatch:
    """A record without a row name that holds how often each pattern stood before ordinary text."""
    counts = Counter()
    for use, n in uses.items():
        counts[pattern_of(use)] += n
    return _found([None], [[]], [[]], [[{"pattern": p, "n": n} for p, n in counts.items() if n > 0]])


def _find(batches):
    uses = Counter()
    for batch in slices(batches):
        base, hits = [], []
        for text in batch.column(1).to_pylist():
            text = text or ""
            spans = base_spans(text)
            taken = sorted((a, b) for _, a, b in spans)
            others, k = [], 0
            for m in IDENTIFIER.finditer(text):
                while k < len(taken) and taken[k][1] <= m.start():
                    k += 1
                if k == len(taken) or taken[k][0] >= m.end():
                    others.append(("id", *m.span()))
            before = {a: use for _, a, _ in spans + others if (use := use_before(text, a))}
            uses.update(USES.findall(text))
            uses.subtract(before.values())
            base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            hits.append(
                [
                    {"kind": k, "start": a, "end": b, "value": instance_of(text[a:b]), "pattern": pattern_of(before[a])}
                    for k, a, b in spans + others
                    if a in before
                ]
            )
        yield _found(batch.column(0).to_pylist(), base, hits, [[]] * len(base))
        if len(uses) > MOST_USES:
            yield _ordinary(uses)
            uses = Counter()
    yield _ordinary(uses)


def row_key(doc_id: str, text: str):
    """Names a row by 128 bits of its id and text, so that equal rows share their spans and others never do."""
    return F.concat_ws("-", F.hex(F.xxhash64(F.col(doc_id), F.col(text))), F.hex(F.xxhash64(F.col(text), F.col(doc_id))))


def shape_of(value):
    """Whether a string holds letters and digits, and whether it has 16 characters or more."""
    return F.concat(
        F.when(value.rlike(r"\p{L}"), "a").otherwise(""), F.when(value.rlike("[0-9]"), "0").otherwise(""), F.when(F.length(value) >= 16, "+").otherwise("")
    )


def score_patterns(hits: DataFrame, uses: DataFrame, path: str, turns: int = 3, support: int = 5, least: float = 0.5) -> DataFrame:
    """``pattern, score``: how sure it is that what follows a pattern is personal.

    ``hits`` has a row ``pattern, value, seed`` per identifier-like string,
    ``uses`` the number ``n`` of ordinary strings behind a ``pattern``. A
    pattern scores the mean of its distinct instances, shrunk towards 0 by one
    doubtful instance, times the share of its uses before identifiers. Left out
    are patterns where that share is below ``least``, which no score can then
    reach, and those with fewer than ``support`` distinct instances. Seeds
    score 1; the doubts that shape and best pattern leave about another
    instance are multiplied. The graph is written to ``path``, which must be new.
    """
    spark = hits.sparkSession
    hits.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"), F.count("*").alias("n")).write.parquet(f"{path}/all")
    edges = spark.read.parquet(f"{path}/all").withColumn("shape", shape_of(F.col("value")))
    shapes = edges.groupBy("value", "shape").agg(F.max("seed").alias("seed")).groupBy("shape").agg(F.avg("seed").alias("alike"))
    often = F.col("n") / (F.col("n") + F.coalesce("ordinary", F.lit(0)))
    pure = (
        edges.groupBy("pattern").agg(F.sum("n").alias("n"), F.count("*").alias("instances")).where(F.col("instances") >= support)
        .join(uses.groupBy("pattern").agg(F.sum("n").alias("ordinary")), "pattern", "left")
        .select("pattern", often.alias("share")).where(F.col("share") >= least)
    )
    # There are eight shapes at most.
    own = edges.join(pure, "pattern").join(F.broadcast(shapes), "shape").select("pattern", "value", "share", F.greatest("seed", "alike").alias("own"))
    own.write.parquet(f"{path}/graph")
    graph = spark.read.parquet(f"{path}/graph")
    known = graph.withColumn("score", F.col("own"))
    for turn in range(turns):
        patterns = known.groupBy("pattern").agg((F.max("share") * F.sum("score") / (F.count("*") + 1)).alias("score"))
        if turn < turns - 1:
            values = graph.join(patterns, "pattern").groupBy("value").agg(F.max("score").alias("best"))
            known = graph.join(values, "value").withColumn("score", 1 - (1 - F.col("own")) * (1 - F.col("best")))
    return patterns


def find_personal_data(
    docs: DataFrame, work_dir: str, doc_id: str = "doc_id", text: str = "text", confident: float = 0.5
) -> DataFrame:
    """``row, base, spans`` for each distinct row, keyed by :func:`row_key`.

    ``base`` holds the fixed formats by kind and start, ``spans`` also the
    identifiers (kind ``id``) behind patterns scoring ``confident`` or more.
    They never overlap a fixed format. A null or empty text has no spans.
    ``work_dir`` must be new; the findings of the one pass over the texts are
    kept there.
    """
    spark = docs.sparkSession
    rows = docs.select(row_key(doc_id, text).alias("row"), F.col(text).alias("text"))
    rows.mapInArrow(_find, FOUND).write.parquet(f"{work_dir}/found")
    written = spark.read.schema(FOUND).parquet(f"{work_dir}/found")
    found = written.where("row IS NOT NULL").dropDuplicates(["row"])
    hits = found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    uses = written.where("row IS NULL").select(F.explode("uses").alias("use")).select("use.*")
    seeds = hits.select("pattern", "value", (F.col("kind") != "id").alias("seed"))
    sure = score_patterns(seeds, uses, f"{work_dir}/patterns", least=confident).where(F.col("score") >= confident)
    added = (
        hits.where("kind = 'id'")
        .join(sure, "pattern")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
    )
    nothing = F.array().cast("array<struct<kind string, start int, end int>>")
    return found.select("row", "base").join(added, "row", "left").select("row", "base", F.concat("base", F.coalesce("added", nothing)).alias("spans"))


def redact(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of :func:`find_personal_data` replaced by its kind, such as ``<email>``.

    Where spans overlap, the one that starts first is replaced whole.
    """
    spans = found.where(F.size("spans") > 0).select(F.col("row").alias("__row"), F.col("spans").alias("__spans"))
    joined = docs.withColumn("__row", row_key(doc_id, text)).join(spans, "__row", "left").drop("__row")
    at = docs.columns.index(text)

    def run(batches):
        for batch in slices(batches, at):
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if spans:
                    whole, parts, done = texts[i], [], 0
                    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                        if s["start"] >= done:
                            parts += [whole[done : s["start"]], f"<{s['kind']}>"]
                            done = s["end"]
                    texts[i] = "".join(parts) + whole[done:]
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return joined.mapInArrow(run, docs.schema)
