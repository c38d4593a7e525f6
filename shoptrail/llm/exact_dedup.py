"""Exact deduplication of whole texts, safe against texts with very many copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of one text are merged and looked up in this many groups.
SALTS = 32


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after white space is made single.  Copies
    are merged in three steps, and in each the whole text is part of the grouping key,
    so equal digests alone never merge two texts: within each input task (partial
    aggregation), then by digest and salt, then over the salts.  Each salt looks up its
    own row of the result, so no task receives all copies of a text.

    Null texts count as empty and are copies of each other.  Rows without a ``doc_id``
    stay only where their whole group has none.  Rows repeated in the table with the
    same id are all kept if their id is.
    """
    texts = docs.select("doc_id", single_spaced(F.col("text")).alias("content"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    texts = texts.withColumn("text_sha256", F.sha2("content", 256))
    salted = texts.groupBy("text_sha256", "salt", "content").agg(F.min("doc_id").alias("keep_id"),
                                                                 F.count(F.lit(1)).alias("copies"))
    groups = (
        salted.groupBy("text_sha256", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"),
             F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
        .select("text_sha256", F.xxhash64("content").alias("probe"), "keep_id", "group_size",
                F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                                   lambda s: F.col("salts").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), s)) != 0))
                .alias("salt"))
    )
    return (
        texts.select("doc_id", "text_sha256", F.xxhash64("content").alias("probe"), "salt")
        .join(groups, ["text_sha256", "probe", "salt"])
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has no copy with a smaller id."""
    return docs.join(exact_duplicates(docs).filter("kept").select("doc_id").distinct(), "doc_id", "left_semi")
