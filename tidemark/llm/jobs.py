"""The operators applied to the ``documents``, ``labels`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import decode_ids, encode_texts
from tidemark.llm.embedding_dedup import near_vectors
from tidemark.llm.exact_dedup import mark_duplicates
from tidemark.llm.huffman import read_tokens, write_tokens
from tidemark.llm.language_id import calibrate, identify, train
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.nearest import search
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import KINDS, find_personal_data, row_key
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.toxicity import learn, score_toxicity
from tidemark.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def huffman_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as Huffman-coded blocks and report each document as read back."""
    run = new_run_dir(spark, "huffman_tokens")
    write_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), f"{run}/tokens", f"{run}/work")
    return read_tokens(spark, f"{run}/tokens").select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1024-token context."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    # Sizes are taken first, so that no text has to move to its count.
    docs = _table(spark, folder, "documents").select("doc_id", "text", size.alias("n_bytes"))
    counted = count_tokens(docs, _tokenizer("byte_bpe_50k.json"), new_run_dir(spark, "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    docs = _table(spark, folder, "documents")
    return pack_documents(docs, _tokenizer("word_bpe_49k.json"), new_run_dir(spark, "packing"), end_id=2)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, chosen by checksum, from which models learn nothing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it, and the digest that copies share."""
    marked = mark_duplicates(_table(spark, folder, "documents").select("doc_id", "text"), new_run_dir(spark, "exact_duplicates"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn(docs, _table(spark, folder, "labels").where(~_held_out()))
    scored = score_toxicity(docs, lexicon, score="score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of documents alike to 85 in 100 of their shingles."""
    docs = _table(spark, folder, "documents")
    found = near_duplicates(docs, new_run_dir(spark, "near_duplicates"), percent=85)
    return found.selectExpr("id AS doc_id", "words AS n_shingles", "component AS component_id", "id = component AS kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its group of vectors linked by a cosine of 0.9 or more."""
    found = near_vectors(_table(spark, folder, "embeddings"), new_run_dir(spark, "near_vectors"))
    return found.selectExpr("id AS vec_id", "links AS n_links", "component AS component_id", "id = component AS kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, new_run_dir(spark, "personal_data"))
    order = F.array(*map(F.lit, KINDS))

    def joined(spans: str):
        ranked = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
        texts = F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(texts, ",")

    counts = {f"n_{kind}": F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS LONG)") for kind in KINDS[:4]}
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("row")).join(found, "row", "left")
    return rows.withColumns(counts).select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"), (F.size("spans") - F.size("base")).alias("n_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by models of the documents that are not held out.

    ``typical`` tells whether the text is as predictable as all but one in a
    thousand known texts; the prediction stands either way.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    known = docs.where(~_held_out() & F.col("lang").isNotNull())
    model = train(known)
    limit = calibrate(known, model)
    found = identify(docs, model).withColumn("held_out", _held_out())
    return found.select("doc_id", "held_out", "lang_pred", "score", (F.col("cross_entropy") <= F.lit(limit)).alias("typical"))
