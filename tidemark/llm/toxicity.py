"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

The lexicon is learned from labelled texts: word beginnings and whole words
whose presence speaks for the toxic label. Texts and terms are folded first,
so that look-alike letters of other scripts and digits standing for letters
do not hide a term. Phrases that hold a term but speak for the clean label
become exceptions and cancel it. The weights found are normalised by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.tokens import slices
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

#: Cyrillic and Greek letters that look like Latin ones, each above its twin.
LOOKALIKES = ("асеіјорѕухһӏԁвмнткαεικνορτυχ", "aceijopsyxhldbmhtkaeiknoptux")
#: Digits and signs written for letters.
DIGITS = ("01345789@$", "oieastbgas")
BREAKS = "".join(map(chr, range(32))) + "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…–— 　"
HIDDEN = "­​‌‍⁠﻿"
STEMS = range(4, 9)

FOLD = {
    **{i: i + 32 for i in range(65, 91)},
    **{ord(c): " " for c in BREAKS},
    **{ord(c): None for c in HIDDEN},
    **{ord(c): t for pair in (LOOKALIKES, DIGITS) for a, t in zip(*pair) for c in {a, a.upper()}},
}


def fold(text: str | None) -> str:
    """Lower-case Latin text between spaces, with look-alikes and digits turned into the letters they stand for."""
    return f" {(text or '').translate(FOLD)} "


def terms_of(text: str) -> set[str]:
    """Candidate terms: `` word `` with both spaces, and its beginnings with the space in front."""
    words = set(text.split())
    return {f" {w} " for w in words if 2 < len(w) <= 24} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


@dataclass
class Lexicon:
    """``weights`` by folded term, ``exceptions`` (folded phrases that cancel terms inside them), logistic ``fit``."""

    weights: dict[str, float]
    exceptions: list[str]
    fit: tuple[float, float, float]

    def automaton(self):
        import ahocorasick

        a = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            a.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            a.add_word(phrase, (len(phrase), None))
        if len(a):
            a.make_automaton()
        return a

    def features(self, automaton, texts: list[str | None]) -> np.ndarray:
        """Weight found, and that weight per hundred characters, both on a log scale."""
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(map(fold, texts)):
            hits = list(automaton.iter(text)) if len(automaton) else []
            spans = [(end - n + 1, end) for end, (n, w) in hits if w is None]
            # The last character may be the space that the next term begins with.
            total = sum(w for end, (n, w) in hits if w is not None and not any(a <= end - n + 1 and end <= b for a, b in spans))
            out[i] = np.log1p(total), np.log1p(100 * total / len(text))
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.fit[0] + features @ np.array(self.fit[1:]), -30, 30)))


def _count_terms(batches):
    for batch in slices(batches, 0):
        n: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for t in terms_of(fold(text)):
                n.setdefault(t, [0, 0])[toxic] += 1
        clean, toxic = zip(*n.values()) if n else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(n, pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], ["term", "clean", "toxic"]
        )


def _count_phrases(terms):
    """Two-word phrases around whole-word and stem hits, by label."""

    def run(batches):
        automaton = Lexicon(dict.fromkeys(terms, 1.0), [], (0, 0, 0)).automaton()
        for batch in slices(batches, 0):
            found = []
            for text, toxic in zip(map(fold, batch.column(0).to_pylist()), batch.column(1).to_pylist()):
                seen = set()
                for end, (n, _) in automaton.iter(text) if len(automaton) else ():
                    start = end - n + 1
                    stop = text.find(" ", start + 1)
                    left = text.rfind(" ", 0, start)
                    right = text.find(" ", stop + 1)
                    seen |= {text[a : b + 1] for a, b in ((left, stop), (start, right)) if 0 <= a and b > 0 and b - a < 60}
                found += [(p, toxic) for p in seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in found], pa.string()), pa.array([t for _, t in found], pa.int64())], ["phrase", "toxic"]
            )

    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Newton steps with a small ridge, which keeps separable data finite."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(3)
    ridge = np.diag([1e-3, 0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", rows: int = 8000) -> Lexicon:
    """A lexicon from at most ``rows`` labelled texts, chosen by a hash of their ids.

    Null labels and ids are left out, and so are labels without a text. With
    no usable terms (few labels, one class only) every text gets a low score.
    """
    chosen = labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max(toxic).alias("__toxic"))
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id).limit(rows)
    sample = docs.join(F.broadcast(chosen), doc_id).select(F.col(text).alias("text"), F.col("__toxic").cast("long").alias("toxic"))
    sample = sample.persist()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    counted = sample.mapInArrow(_count_terms, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    least = max(3, n_toxic // 100)
    # A term counts if its presence raises the odds tenfold at three standard errors' distance from none.
    strong = counted.withColumns({"weight": odds, "z": odds / error}).where((F.col("toxic") >= least) & (F.col("weight") > 2.3))
    strong = strong.where(F.col("toxic") > 20 * F.col("clean")).orderBy(F.desc("toxic"), F.desc(F.length("term")), "term").limit(5000)
    weights: dict[str, float] = {}
    for r in strong.collect():
        term = r["term"]
        if not any(term.startswith(t) or t.startswith(term) for t in weights):
            weights[term] = float(r["weight"])
    phrases = (
        sample.mapInArrow(_count_phrases(list(weights)), "phrase string, toxic long")
        .groupBy("phrase")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .where("n >= 3 AND toxic = 0")
        .orderBy(F.desc("n"), "phrase")
        .limit(5000)
    )
    lexicon = Lexicon(weights, [r["phrase"] for r in phrases.collect()], (-3.0, 0.0, 0.0))
    if weights:
        measured = sample.mapInArrow(_measure(lexicon), "toxic long, total double, share double").toPandas()
        lexicon.fit = _logistic(measured[["total", "share"]].to_numpy(), measured["toxic"].to_numpy())
    sample.unpersist()
    return lexicon


def _measure(lexicon):
    def run(batches):
        automaton = lexicon.automaton()
        for batch in slices(batches, 0):
            x = lexicon.features(automaton, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(x[:, 0]), pa.array(x[:, 1])], ["toxic", "total", "share"])

    return run


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for each whole text; a column of that name is replaced.

    A null or empty text has no terms and scores like a clean one. Each row is
    scored on its own, so repeated rows get equal scores.
    """
    rows = docs.drop(score)
    at = rows.columns.index(text)

    def run(batches):
        automaton = lexicon.automaton()
        for batch in slices(batches, at):
            found = lexicon.scores(lexicon.features(automaton, batch.column(at).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, score])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(score, DoubleType())]))
