"""Small tables for the corpus operators; every text here is made up for the tests."""

import os
import random
import uuid

from pyspark.sql import SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs(spark: SparkSession, texts: dict | list):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in rows], DOCS)


def work(scratch: str) -> str:
    return f"{scratch}/{uuid.uuid4().hex}"


def words(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


ODD_TEXTS = {
    1: "Plain words, and more words.",
    2: None,
    3: "",
    4: "  two  spaces \n\n and\ttabs   ",
    5: "x" * 30_000,
    6: "Ünïcödé 漢字 😀 İSTANBUL ſ ½ it's <|endoftext|> they'll",
    7: "Plain words, and more words.",
    8: "many words " * 6000,
    9: "12 345 6.7.8.9 !!! ***",
}
