"""Toxicity of documents and sentences, on made-up texts and held-out labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from exposure_stats.llm import jobs, toxicity
from exposure_stats.llm.linear import id_remainder

SCHEMA = "doc_id long, text string, score string, offending string, label string"


def corpus(spark, n=400):
    """Invented texts: every fourth has one sentence with a made-up insult."""
    draw, rows = random.Random(1), []
    for i in range(n):
        sentences = [" ".join(draw.choices("the river stone ünder light water paper".split(), k=6)) for _ in range(8)]
        if i % 4 == 0:
            sentences[3] += draw.choice([" blorfing", " zwarf"])
        rows.append((i, ". ".join(sentences) + ".", "x", "x", "x"))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)], "doc_id long, toxic int")


def test_offending_sentences_are_found_from_document_labels(spark):
    docs, labels = corpus(spark)
    judged = toxicity.judge_documents(docs, toxicity.fit_toxicity(docs, labels)).join(docs.select("doc_id", "text"), "doc_id")
    for row in judged.collect():
        assert (row.score >= toxicity.TOXIC) == (row.doc_id % 4 == 0)
        assert len(row.offending) == (row.doc_id % 4 == 0)
        for sentence in row.offending:
            text = row.text[sentence.start : sentence.past]
            assert text.endswith(("blorfing.", "zwarf.")) and text.count(".") == 1


def test_odd_rows_labels_and_empty_tables(spark):
    docs, labels = corpus(spark)
    model = toxicity.fit_toxicity(docs, labels)
    odd = [(1, None), (2, ""), (3, " .!\n."), (4, "river " * 200_000 + "zwarf."), (4, "zwarf"), (None, "zwarf")]
    rows = spark.createDataFrame([(i, text, "x", "x", "x") for i, text in odd], SCHEMA)
    found = [(r.doc_id, r.score >= toxicity.TOXIC) for r in toxicity.judge_documents(rows, model).collect()]
    assert sorted(found, key=str) == [(1, False), (2, False), (3, False), (4, True), (4, True), (None, True)]
    assert toxicity.judge_documents(docs.limit(0), model).count() == 0
    for only, score in ((labels.where("toxic = 1"), 1.0), (labels.where("toxic = 0"), 0.0), (labels.limit(0), 0.0)):
        unlearned = toxicity.judge_documents(rows, toxicity.fit_toxicity(docs, only)).collect()
        assert {r.score for r in unlearned} == {score}
    assert toxicity.fit_toxicity(docs.limit(0), labels).unseen == pytest.approx(0.25)


def test_held_out_documents(spark, data_dir):
    found = jobs.document_toxicity(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where(id_remainder("doc_id", 5) == 0)
    held_out = found.where("held_out").join(labels, "doc_id")
    right, toxic, caught = held_out.agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")),
        F.sum("toxic"),
        F.sum(F.col("predicted") * F.col("toxic")),
    ).first()
    assert right > 0.97 and caught > 0.85 * toxic
