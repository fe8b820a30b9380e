"""One job per training-data operator: read the tables of a folder, return the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_stats.llm import clusters, decontaminate, languages, licenses, mixing, quality, simhash, suffix_tree
from exposure_stats.llm import token_counts, topk, toxicity
from exposure_stats.llm.linear import id_remainder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and benchmark items that a window of ten item words hits."""
    found = decontaminate.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = decontaminate.words_hit(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out of training."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(id_remainder("doc_id", 4) != 2)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.sampled_copies(read(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of training."""
    docs = read(spark, folder, "documents")
    model = languages.fit_languages(docs.where(id_remainder("doc_id", 4) != 2))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document; ``TOKENIZER_DIR`` names the default tokenizer folder."""
    path = f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    found = token_counts.count_tokens(read(spark, folder, "documents"), path)
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each query vector; every fiftieth id is a query."""
    vectors = read(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    scored = suffix_tree.score_texts(docs, docs.where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that names a licence, with its family."""
    return licenses.scan(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; a fifth of the ids is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read(spark, folder, "labels").where(~held_out)
    judged = toxicity.judge_documents(docs, toxicity.fit_toxicity(docs, labels))
    predicted = (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted")
    return judged.select("doc_id", held_out.alias("held_out"), "score", predicted, "offending")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after ten rounds from eight vectors chosen by a hash of their id."""
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return clusters.cluster_summary(*clusters.cluster_vectors(read(spark, folder, "embeddings"), first))
