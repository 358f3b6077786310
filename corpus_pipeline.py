"""Corpus cleaning in five stages, each written as Parquet and read by the next.

Toxic documents go first, then exact and near copies, then documents that hold
benchmark passages; what is left is encoded. Every stage but the last returns the
documents that it keeps, with all their columns.

Null texts count as empty, and of all texts without words one stays. Repeated rows are
copies, of which one stays. Very long texts are read whole. Empty tables give an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import byte_bpe, decontaminate, exact_dedup, simhash, toxicity
from eventlens.llm.rows import table
from eventlens.session import work_path


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't take for toxic."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, where each token starts, and digests."""
    return byte_bpe.encode_documents(docs, byte_bpe.load_tokenizer())


STAGES = [
    ("toxicity", keep_civil),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_variant),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus_pipeline", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
