"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and has the columns
of ``documents``; the last returns pieces of sequences. Stages are written to
the shared folder and read again, so a lost executor repeats one stage's tasks
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_dedup import drop_duplicates
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import find_personal_data, redact
from tidemark.llm.toxicity import learn, score_toxicity
from tidemark.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the folder's labels finds likelier clean than toxic."""
    lexicon = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, lexicon, score="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space, and one row of it if it is repeated."""
    return drop_duplicates(docs, new_run_dir(spark, "exact_copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates; rows without an id stay."""
    groups = near_duplicates(docs, new_run_dir(spark, "near_copies"))
    copies = groups.where("id != component").selectExpr("id AS doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    clean = redact(docs, find_personal_data(docs, new_run_dir(spark, "redaction")))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, new_run_dir(spark, "sequences"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    work = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{n}")
        docs = spark.read.parquet(f"{work}/{n}")
    return docs
