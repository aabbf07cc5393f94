"""From raw documents to packed training sequences.

``STAGES`` lists the steps. Each takes the session, the documents that the
step before left and the folder of tables, and returns a DataFrame. All but
the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm import language_id, line_dedup, mixing, packing, simhash_dedup
from pedalytics.operators.lineage import checkpointed

#: Texts less like every known language than this are not kept; ordinary text scores above 0.38.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus is labelled with."""
    return language_id.keep_identified(docs, language_id.learn_profiles(docs), LEAST_LANGUAGE_SCORE)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, exactly or but for one edit, and documents of which nothing is left."""
    return line_dedup.drop_repeated_lines(docs).where(F.col("text").rlike(line_dedup.INK))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with fingerprints at most three bits apart."""
    return simhash_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, and shuffle them."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and give every piece its place in a sequence of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("simhash_dedup", without_near_duplicates),
    ("source_mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each result as Parquet in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir), name)
    return docs
