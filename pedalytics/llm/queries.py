"""The corpus jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm import (
    bpe_trie, language_id, line_dedup, mixing, packing, quality_classifier, quality_rules, secret_ledger, simhash_dedup, token_store,
)
from pedalytics.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/pedalytics/{name}/{uuid.uuid4().hex}"


def _id_hash() -> Column:
    """CRC-32 of the document id as text; its remainders make the folds that models are tested on."""
    return F.crc32(F.col("doc_id").cast("string"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every text with a model learned from four fifths of the labels."""
    held_out = _id_hash() % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = quality_classifier.score_quality(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus, exactly or but for one edit."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus to token files and list each document's place and checksum as read back from them."""
    files = token_store.write_token_files(_table(spark, data_dir, "documents"), _new_folder(spark, "token_files"))
    return token_store.read_token_files(files, digest=True)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the corpus for secrets through a new ledger and list the findings of every document."""
    versions = _table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    findings = secret_ledger.scan_history(versions, _new_folder(spark, "secret_ledger"))
    return secret_ledger.summarize(versions, findings).withColumnRenamed("path", "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every text by repetition and by its distance from ordinary text."""
    return quality_rules.judge(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every text with profiles learned from two thirds of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = _id_hash() % 3 == 1
    found = language_id.identify(docs, language_id.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word SimHash fingerprints differ in at most three bits."""
    return simhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, and shuffle the result."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the corpus in sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus, decode it again, and list checksums of both for every document."""
    sha = lambda text: F.sha2(text, 256)
    found = bpe_trie.encode_documents(_table(spark, data_dir, "documents"))
    digests = sha(F.array_join("ids", ",")).alias("ids_sha256"), sha(F.col("decoded")).alias("decoded_sha256")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)
