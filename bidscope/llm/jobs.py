"""The corpus jobs over a folder of tables.

Each takes a session and a folder that holds ``documents``, ``labels``, ``benchmark`` or
``pages`` as Parquet tables, and returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import contamination, exact_copies, host_trust, licences, likelihood, mixing, near_duplicates, personal_data, quality, toxicity
from bidscope.llm.token_store import read_token_store, write_token_store
from bidscope.session import run_dir
from bidscope.sources.tables import read_table

#: Wanted shares of the corpus' tokens by language.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """A fixed, even split of the documents: the checksum of the id's text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def language_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages reach their target shares."""
    return mixing.document_rates(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), LANGUAGE_TARGETS)


def stored_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token ids of all documents, reads them back and sums them up.

    Per document: ``start`` (ids before it), ``n_tokens`` and the checksum of its ids as
    little-endian 32-bit integers.
    """
    return encode_and_check(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))


def encode_and_check(documents: DataFrame, tokenizer: str) -> DataFrame:
    store = run_dir(documents.sparkSession, "token-store")
    write_token_store(documents, store, tokenizer)
    return read_token_store(documents.sparkSession, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def personal_data_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of strict matches by kind for each document, their digest, and all spans."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    strict = found.withColumn("strict", F.filter("spans", lambda span: span["by_pattern"]))
    kinds = F.col("strict")["kind"]
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERN_KINDS]
    return strict.select("doc_id", *counts, F.sha2(_spans_text(F.col("strict")), 256).alias("base_sha256"), _spans_text(F.col("spans")).alias("spans"))


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of them is held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder(3) == 1
    weights = toxicity.train_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.toxicity_scores(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.REJECT_SCORE).cast("int").alias("predicted")
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def page_report(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every web page, by its address and the links in the pages."""
    return host_trust.page_verdicts(read_table(spark, folder, "pages"))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.licence_notices(read_table(spark, folder, "documents"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item."""
    return contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log-likelihoods of all documents; a seventh of them is held out from training."""
    return likelihood.text_likelihoods(
        read_table(spark, folder, "documents"), id_remainder(7) == 2, vocabulary or tokenizer_file("piece_bpe_32k.model")
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))
