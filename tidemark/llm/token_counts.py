"""Token counts through a persistent digest cache.

Counts are stored once per distinct text and tokenizer version in a Parquet
table. A run joins the digests of its texts to that table, encodes only the
distinct texts it lacks, appends their counts and joins again. A second run
over the same texts encodes nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import read_definition, slices, worker_encoder
from tidemark.shipping import ship_by_value

ship_by_value(__name__)

CACHE = "content binary, tokenizer string, n_tokens long"


def _count_batches(definition):
    def run(batches):
        encoder = worker_encoder(definition.value)
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(encoder.counts(b.column(1)).astype(np.int64))], ["content", "n_tokens"]
            )

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the ids of each whole text without added special tokens.

    ``cache_dir`` is the cache table, created if missing; tokenizer versions
    (digests of the file) share it. A null text counts as empty and has 0
    tokens. Repeated rows each get their count; all other columns stay, except
    that existing ``n_tokens`` is replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    version = hashlib.sha256(definition.encode()).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_dir)

    content = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))

    def cached():
        rows = spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # parallel runs may add a text twice

    missing = (
        docs.select(content.alias("content"), F.col(text).alias("text"))
        .join(cached(), "content", "left_anti")
        .dropDuplicates(["content"])
    )
    sent = spark.sparkContext.broadcast(definition)
    missing.mapInArrow(_count_batches(sent), "content binary, n_tokens long").select(
        "content", F.lit(version).alias("tokenizer"), "n_tokens"
    ).write.mode("append").parquet(cache_dir)
    keyed = docs.drop("n_tokens").withColumn("__content", content)
    counts = cached().withColumnRenamed("content", "__content")
    return keyed.join(counts, "__content", "left").drop("__content")
