"""Language identification by character models with interpolated Kneser-Ney smoothing.

Spark counts the letter n-grams of every labelled text and turns all of them
into probabilities, whatever their number. These lie in sorted hash arrays
shared by all languages, in files of the shared folder that tasks map into
memory instead of loading them. A text goes to the language with the lowest cross-entropy per
letter. A text's words are scored once per worker and weighted by how often
they occur, so scoring costs little more than splitting.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices, worker_state
from tidemark.session import new_run_dir
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

ORDER = 4
CACHED_WORDS = 250_000
PRIME = np.uint64(0x9E3779B97F4A7C15)


def words_of(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Codes and distinct lower-case words of all texts, and each text's offsets into the codes."""
    letters = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[^\p{L}]+", " ")
    cut = pc.split_pattern(pc.utf8_lower(letters), " ")
    coded = cut.flatten().dictionary_encode()
    offsets = cut.offsets.to_numpy().astype(np.int64)
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), offsets - offsets[0]


def windows_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every ``ORDER``-letter window of the padded words, and the word each belongs to."""
    pad = " " * (ORDER - 1)
    letters = np.frombuffer("".join(f"{pad}{w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), sizes)
    first = np.arange(len(word)) + word * (ORDER - 1)
    return letters[first[:, None] + np.arange(ORDER)], word


def hashes(windows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of letters."""
    h = np.full(len(windows), windows.shape[1], np.uint64)
    for column in windows.T:
        h = (h ^ column.astype(np.uint64)) * PRIME
        h ^= h >> np.uint64(29)
    return h


def _count_grams(batches):
    for batch in slices(batches, 0):
        languages = batch.column(1).dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            texts = batch.column(0).filter(pc.equal(languages.indices, code))
            codes, words, _ = words_of(texts)
            some = np.flatnonzero([w != "" for w in words])
            if not len(some):
                continue
            windows, word = windows_of([words[i] for i in some])
            times = np.bincount(codes, minlength=len(words))[some]
            _, first, group = np.unique(hashes(windows), return_index=True, return_inverse=True)
            n = np.bincount(group, times[word]).astype(np.int64)
            grams = np.ascontiguousarray(windows[first]).tobytes().decode("utf-32-le", "surrogatepass")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([language] * len(n), pa.string()),
                    pa.array([grams[i : i + ORDER] for i in range(0, len(grams), ORDER)]),
                    pa.array(n),
                ],
                ["lang", "gram", "n"],
            )


class KneserNey:
    """Probabilities of all languages' models, looked up together.

    For each order, ``seen`` holds the discounted share of an n-gram after its
    context and ``rest`` the weight a context leaves to the shorter model; rows
    are n-grams in order of their hashes, columns languages, and one last row
    stands for all others. The files ``<table>.keys`` and ``<table>.rows`` in
    ``folder`` hold them: tables 0 and 1 are ``seen`` and ``rest`` of order 1.
    """

    def __init__(self, languages: list[str], alphabet: int, folder: str):
        self.languages, self.floor, self.folder = languages, 1.0 / (alphabet + 1), folder
        self._orders = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_orders": None}

    @property
    def orders(self) -> list[tuple[np.ndarray, ...]]:
        if self._orders is None:
            self._orders = [(*self._mapped(2 * i), *self._mapped(2 * i + 1)) for i in range(ORDER)]
        return self._orders

    def _mapped(self, table: int) -> tuple[np.ndarray, np.ndarray]:
        keys = np.memmap(f"{self.folder}/{table}.keys", np.int64, "r")
        return keys, np.memmap(f"{self.folder}/{table}.rows", np.float32, "r", shape=(len(keys) + 1, len(self.languages)))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each window's last letter after the others, in each language."""
        p = np.full((len(windows), len(self.languages)), self.floor)
        for size, (keys, seen, contexts, rest) in enumerate(self.orders, 1):
            p *= rest[self._rows(contexts, hashes(windows[:, ORDER - size : -1]).view(np.int64))]
            p += seen[self._rows(keys, hashes(windows[:, ORDER - size :]).view(np.int64))]
        return p

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word, its end included, in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for at in range(0, len(words), 20_000):
            windows, word = windows_of(words[at : at + 20_000])
            p = self.probabilities(windows)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            out[at : at + 20_000] = np.add.reduceat(np.log(p), starts)
        return out

    @staticmethod
    def _rows(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, at, len(keys))


def _hash_grams(batches):
    for b in batches:
        tables = b.column("table").to_numpy()
        for table in np.unique(tables):
            own = b.take(pa.array(np.flatnonzero(tables == table)))
            letters = np.frombuffer("".join(own.column("gram").to_pylist()).encode("utf-32-le"), np.uint32)
            # Odd tables hold contexts, which are one letter shorter.
            keys = hashes(letters.reshape(own.num_rows, table // 2 + 1 - table % 2)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [own.column("table"), pa.array(keys), own.column("language"), own.column("value")], ["table", "key", "language", "value"]
            )


def _pack_rows(batches):
    for b in batches:
        tables = b.column("table").to_numpy()
        for table in np.unique(tables):
            own = b.take(pa.array(np.flatnonzero(tables == table)))
            keys, rows = own.column("key").to_numpy(), own.column("values").flatten().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([table], pa.int32()), pa.array([keys.tobytes()]), pa.array([rows.tobytes()])], ["table", "keys", "rows"]
            )


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> KneserNey:
    """Models of every non-null ``lang``, from all n-grams of the whole texts of all its rows.

    Texts without letters add nothing; without any labelled letters the model
    has no languages. The model's files lie in a new folder under the shared
    folder, which has to be one that all tasks can open as a local path; the
    driver passes them on piece by piece and never holds a whole table.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "language_models")
    place = urlsplit(run_dir)
    if place.scheme not in ("", "file"):
        raise ValueError(f"language models are mapped into memory and need a mounted shared folder, not {run_dir}")
    rows = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    grams = rows.mapInArrow(_count_grams, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams.write.parquet(f"{run_dir}/grams")
    level = spark.read.schema("lang string, gram string, n long").parquet(f"{run_dir}/grams")
    levels = [level.withColumn("size", F.lit(ORDER))]
    for size in range(ORDER - 1, 0, -1):
        # Shorter models count in how many contexts an n-gram occurs, not how often.
        level = level.groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        levels.append(level.withColumn("size", F.lit(size)))
    counts = reduce(DataFrame.unionByName, levels)

    rare = counts.groupBy("size", "lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
    languages = sorted({r["lang"] for r in rare})
    folder = f"{unquote(place.path)}/arrays"
    model = KneserNey(languages, level.select("gram").distinct().count(), folder)
    if not languages:
        return model
    discounts = spark.createDataFrame(
        [
            (r["size"], r["lang"], languages.index(r["lang"]), r["once"] / (r["once"] + 2 * r["twice"]) if r["once"] and r["twice"] else 0.5)
            for r in rare
        ],
        "size int, lang string, language int, discount double",
    )
    counts = counts.join(F.broadcast(discounts), ["size", "lang"]).withColumn("context", F.expr("substring(gram, 1, size - 1)"))
    after = ["size", "language", "context"]
    total = F.sum("n").over(Window.partitionBy(*after))
    seen = counts.select(
        (2 * F.col("size") - 2).alias("table"), "language", "gram", (F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / total).alias("value")
    )
    left = F.least(F.first("discount") * F.count("*") / F.sum("n"), F.lit(1.0))
    rest = counts.groupBy(*after).agg(left.alias("value")).select((2 * F.col("size") - 1).alias("table"), "language", F.col("context").alias("gram"), "value")
    hashed = seen.union(rest).mapInArrow(_hash_grams, "table int, key long, language int, value double")
    columns = [F.max(F.when(F.col("language") == i, F.col("value"))) for i in range(len(languages))]
    missing = (F.col("table") % 2).cast("double")
    values = F.array(*[F.coalesce(c, missing).cast("float") for c in columns]).alias("values")
    packed = hashed.groupBy("table", "key").agg(values).orderBy("table", "key").mapInArrow(_pack_rows, "table int, keys binary, rows binary")

    os.makedirs(folder)
    for part in packed.toLocalIterator():
        for name in ("keys", "rows"):
            with open(f"{folder}/{part['table']}.{name}", "ab") as f:
                f.write(part[name])
    for table in range(2 * ORDER):
        with open(f"{folder}/{table}.rows", "ab") as f:
            f.write(np.full(len(languages), table % 2, np.float32).tobytes())
    return model


def cross_entropies(model: KneserNey, texts: pa.Array, cache: dict) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per letter of each text in each language, and its number of letters (0: nothing to score)."""
    codes, words, offsets = words_of(texts)
    if len(cache.setdefault("rows", {})) > CACHED_WORDS or "scores" not in cache:
        cache |= {"rows": {"": 0}, "scores": np.zeros((1, len(model.languages) + 1))}
    new = [w for w in words if w not in cache["rows"]]
    if new:
        sizes = np.fromiter(map(len, new), np.float64, len(new)) + 1
        n = len(cache["rows"])
        if n + len(new) > len(cache["scores"]):
            cache["scores"] = np.concatenate([cache["scores"][:n], np.zeros((n + 2 * len(new), len(model.languages) + 1))])
        cache["scores"][n : n + len(new)] = np.column_stack([model.word_scores(new), sizes])
        cache["rows"].update(zip(new, range(n, n + len(new))))
    rows = np.fromiter(map(cache["rows"].__getitem__, words), np.int64, len(words))
    total = np.add.reduceat(cache["scores"][rows[codes]], offsets[:-1]) if len(texts) else np.zeros((0, len(model.languages) + 1))
    letters = total[:, -1]
    return -total[:, :-1] / np.maximum(letters, 1)[:, None], letters


def identify(
    docs: DataFrame, model: KneserNey, doc_id: str = "doc_id", text: str = "text", sharpness: float = 10.0, reject_above: float | None = None
) -> DataFrame:
    """``doc_id, lang_pred, score, cross_entropy`` for each row.

    ``lang_pred`` has the lowest cross-entropy per letter (ties: first in
    order) and ``score`` is its share of exp(-sharpness * cross-entropy).
    ``und`` with score 0 stands for a null text, one without letters, and one
    whose cross-entropy exceeds ``reject_above`` (see :func:`calibrate`).
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    def run(batches):
        # Scores belong to one model, which its folder names; those of an earlier one are dropped.
        state, folder = worker_state(), sent.value.folder
        if state.get("language scores", (None,))[0] != folder:
            state["language scores"] = folder, {}
        cache = state["language scores"][1]
        languages = np.array([*sent.value.languages, "und"], object)
        for batch in slices(batches):
            if len(languages) == 1:
                lang, score, best = ["und"] * batch.num_rows, np.zeros(batch.num_rows), np.full(batch.num_rows, np.nan)
            else:
                entropy, letters = cross_entropies(sent.value, batch.column(1), cache)
                pick, best = entropy.argmin(1), entropy.min(1)
                share = 1 / np.exp(-sharpness * (entropy - best[:, None])).sum(1)
                known = (letters > 0) & (best <= (np.inf if reject_above is None else reject_above))
                lang, score = languages[np.where(known, pick, -1)], np.where(known, share, 0.0)
                best = np.where(letters > 0, best, np.nan)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(best, from_pandas=True)],
                ["doc_id", "lang_pred", "score", "cross_entropy"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, cross_entropy double")


def calibrate(docs: DataFrame, model: KneserNey, accepted: float = 0.999, **columns) -> float | None:
    """The cross-entropy that a share ``accepted`` of all known texts stays below, to one in 100,000 of them."""
    return identify(docs, model, **columns).agg(F.percentile_approx("cross_entropy", accepted, 100_000)).first()[0]
