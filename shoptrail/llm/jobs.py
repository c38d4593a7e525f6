"""Jobs over a folder of corpus tables: ``documents`` (doc_id, text, source), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (decontamination, exact_dedup, filter_audit, licenses, line_dedup, main_text, mixing, near_dedup,
                           personal_data, quality, token_codes, toxicity, whitening)
from shoptrail.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the training mix takes from every document, in training order.  Documents that
    it leaves out follow in the order of a hash, so that no task sorts all of them."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"))
    return (plan.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), F.xxhash64("doc_id")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.license_report(read_table(spark, folder, "documents"))


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents in order of their id, and the index read from them."""
    return token_codes.tokenized(read_table(spark, folder, "documents"), tokenizer_file())


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return line_dedup.remove_repeated_runs(read_table(spark, folder, "documents"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data and secrets in every document."""
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened coordinates of every embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each language, in every order."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
