"""The whole pipeline over a small corpus made up for the test."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import docs, words


def corpus(spark):
    plain = {i: " ".join(words(i, 120)) for i in range(40)}
    near = {100 + i: plain[i] + " and a few more" for i in range(5)}
    exact = {200 + i: plain[10 + i].replace(" ", "  ") for i in range(5)}
    toxic = {300 + i: " ".join(words(400 + i, 60)) + " grobian scum grobian" for i in range(12)}
    private = {400: " ".join(words(900, 60)) + " write to jane.doe@example.org today", 401: None, 402: ""}
    table = docs(spark, plain | near | exact | toxic | private)
    repeated = table.where("doc_id = 20")
    return table.unionByName(repeated).selectExpr("*", "'mine' AS kept", "doc_id AS group_size", "'b' AS component", "1 AS id"), toxic


def test_stages(spark, scratch):
    table, toxic = corpus(spark)
    table.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*range(40), *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, rows, scratch).write.parquet(f"{scratch}/{len(left)}")
        rows = spark.read.parquet(f"{scratch}/{len(left)}")
        assert rows.schema.names == table.schema.names
        assert rows.where("kept != 'mine' OR group_size != doc_id OR component != 'b' OR id != 1").count() == 0
        left[name] = sorted(r["doc_id"] for r in rows.select("doc_id").collect())
    clean = {*range(40), *range(100, 105), *range(200, 205), 400, 401, 402}
    assert set(left["toxicity"]) == clean and len(left["toxicity"]) == len(clean) + 1
    # Of equal texts the longest stays, here those with wider gaps; null and empty texts are equal.
    apart = clean - set(range(10, 15)) - {402}
    assert left["exact duplicates"] == sorted(apart)
    assert left["near duplicates"] == left["personal data"] == sorted(apart - set(range(100, 105)))
    text = rows.where("doc_id = 400").first()["text"]
    assert "jane.doe" not in text and text.startswith(" ".join(words(900, 60)))

    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(left["personal data"])
    assert packed.groupBy("doc_id").agg((F.sum("length") == F.max("doc_tokens")).alias("whole")).where("NOT whole").count() == 0


def test_an_empty_corpus(spark, scratch):
    corpus(spark)[0].limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert "TOKENIZER_DIR" in os.environ and corpus_pipeline.run(spark, scratch).count() == 0
