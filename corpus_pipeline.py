"""From raw documents to token ids: the filters of a training corpus, one after another.

Each stage takes (spark, documents, data_dir) and returns a DataFrame.  All but
the last return the columns of the table ``documents``; the last returns the
token ids of what the others kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm import bpe, decontamination, language_id, quality, simhash
from ridewise.llm.common import read_table
from ridewise.session import workspace


def identify_language(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents in a language that the labelled ones teach."""
    return language_id.keep_identified(spark, documents, language_id.training_rows(documents))


def rank_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that rank with those labelled good."""
    return quality.keep_good(documents, quality.learn_outside_fold(documents, read_table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontamination.keep_clean(documents, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, with their number and the digest of the text they decode to."""
    found = documents.select("doc_id", bpe.encoded(spark, F.col("text")).alias("found"))
    return found.select("doc_id", F.size("found.ids").alias("n_tokens"), "found.ids", F.sha2("found.decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", identify_language),
    ("quality", rank_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written before the next reads it."""
    folder = workspace(spark, "corpus")
    documents = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
