"""From raw documents to token files: the stages of a training corpus, in order.

Every stage takes the documents that the one before it kept, and its result is written
as Parquet and read again, so that a stage can be run anew on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import decontamination, jobs, mixing, near_dedup, quality, token_codes
from shoptrail.llm.components import written
from shoptrail.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight, repeats included, in training order."""
    return mixing.training_order(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the order in which the documents' own files hold them,
    which is the training order; documents that come from no file go by id."""
    name = "_metadata.file_name"
    in_files = (F.length(name), F.col(name), F.col("_metadata.row_index"))
    return token_codes.tokenized(docs, jobs.tokenizer_file(), in_files if docs.inputFiles() else (F.col("doc_id"),))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_first_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix_sources),
    ("token output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the index of the token files."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
