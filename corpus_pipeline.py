"""The corpus pipeline: from raw documents to a cleaned, deduplicated mix of sources.

Every stage takes the session, the documents its predecessor kept and the folder of the tables,
and returns the documents it keeps. Stages are written to the shared folder before the next one
reads them, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure_stats.llm import decontaminate, languages, mixing, quality, simhash
from exposure_stats.llm.jobs import read
from exposure_stats.session import scratch_path


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be determined."""
    return languages.keep_identified(docs, languages.fit_languages(docs))


def good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, read(spark, folder, "labels")))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near duplicates."""
    return simhash.keep_first_of_each(docs, shingle_words=3, max_bits=2)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.keep_clean(docs, read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed(docs)


STAGES = [
    ("language identification", identified),
    ("quality classifier", good),
    ("near-duplicate removal", distinct),
    ("benchmark decontamination", decontaminated),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
