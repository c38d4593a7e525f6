"""Removal of passages, runs of whole lines, that already stand earlier in the corpus.

Winnowing: every stretch of lines with enough words picks its least line, by an order
that looks at the lines alone, as a fingerprint.  Stretches that are equal pick the same
line, so documents that share a passage share a fingerprint, and few lines are compared.

From the fingerprints that stand in several places, matches are extended both ways: from
every line of their documents a shingle reaches over the next lines until it holds enough
words, and another over the lines before.  A shingle that also stands earlier, wherever
that is, is deleted.  Each line of a repeated run lies in such a shingle within the run,
so the whole run goes, also where its parts stand in different places still earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptrail.session import cut_lineage

# Words in a shingle: every repeated run of as many words in whole lines is found.
SHINGLE = 40


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash(*columns: Column) -> Column:
    """128 bits, so that no two different passages of a large corpus are taken for equal."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def _counted(lines: DataFrame) -> DataFrame:
    """One row per line with words, and its first and last word in the document."""
    one = lines.select("key", "doc_id", F.posexplode(F.arrays_zip("hashes", "words")).alias("line", "of"))
    one = one.select("key", "doc_id", "line", "of.hashes", F.col("of.words").cast("long").alias("words")).filter("words > 0")
    in_order = Window.partitionBy("key").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    return one.withColumn("end", F.sum("words").over(in_order)).withColumn("start", F.col("end") - F.col("words"))


def _ahead() -> Window:
    return Window.partitionBy("key").orderBy("start").rangeBetween(0, SHINGLE - 1)


def sharing(lines: DataFrame) -> DataFrame:
    """``key`` of every document with a fingerprint that also stands in another place.

    Long lines come first in the order that picks fingerprints, as short ones are often
    the same in documents that share nothing else."""
    ahead = _ahead()
    least = F.min(F.struct((-F.col("words")).alias("words"), "hashes", "line")).over(ahead)
    picked = (_counted(lines).select("key", least.alias("least"), F.sum("words").over(ahead).alias("held"))
              .filter(F.col("held") >= SHINGLE).select("key", F.col("least.hashes").alias("print"), F.col("least.line").alias("line"))
              .groupBy("print", "key").agg(F.min("line").alias("first"), F.max("line").alias("last")))
    repeated = (picked.groupBy("print").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("first") != F.col("last")).alias("within"))
                .filter("n > 1 or within").select("print"))
    return picked.join(repeated, "print", "left_semi").select("key").distinct()


def repeated_runs(lines: DataFrame) -> DataFrame:
    """Runs of lines that occur earlier: ``key``, ``first``, ``last`` (line numbers from 0).

    ``lines`` has one row per document: ``key`` (unique), ``doc_id``, ``hashes`` and
    ``words``, both by line.  Earlier means a smaller (doc_id, key, line number).  Runs
    can overlap.  Lines without words belong to no run, but may lie inside one.
    """
    one = _counted(lines.join(sharing(lines), "key", "left_semi"))
    ahead = _ahead()
    behind = Window.partitionBy("key").orderBy("end").rangeBetween(1 - SHINGLE, 0)

    def stretch(over: Window, enough: Column) -> Column:
        return F.when(enough, F.struct(F.collect_list("hashes").over(over).alias("lines"),
                                       F.min("line").over(over).alias("first"), F.max("line").over(over).alias("last")))

    # Where the lines before this one are too few words without it, the shingle
    # behind is also the one ahead of its first line.
    shingles = (
        one.select("key", "doc_id", F.array(
            stretch(ahead, F.sum("words").over(ahead) >= SHINGLE),
            stretch(behind, F.sum("words").over(behind) - F.col("words") >= SHINGLE)).alias("found"))
        .select("key", "doc_id", F.explode(F.array_compact("found")).alias("found"))
        .select("key", "doc_id", _hash(F.col("found.lines")).alias("shingle"), "found.first", "found.last")
    )
    earliest = (shingles.groupBy("shingle")
                .agg(F.min(F.struct("doc_id", "key", "first")).alias("source"), F.count(F.lit(1)).alias("places"))
                .filter("places > 1").select("shingle", "source"))
    return (shingles.drop("doc_id").join(earliest, "shingle")
            .filter((F.col("key") != F.col("source.key")) | (F.col("first") != F.col("source.first")))
            .select("key", "first", "last"))


def remove_repeated_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` without
    the lines of runs that stand earlier in the corpus.

    The first place of a passage, by document id and then line, keeps it.  Runs of
    fewer than 40 words stay, such as headings and licence lines.  Lines without words
    go only from inside a passage.  Null texts stay null.
    Rows repeated with the same id and text count as one document, and each gets the
    same result; a null id comes before all others.
    """
    docs = docs.select("doc_id", "text", _hash(F.col("doc_id"), F.col("text")).alias("key"))
    lines = docs.filter(F.col("text").isNotNull()).select(
        "key", "doc_id",
        F.transform(_lines(F.col("text")), lambda x: _hash(F.trim(x))).alias("hashes"),
        F.transform(_lines(F.col("text")), lambda x: F.when(F.trim(x) == "", 0).otherwise(F.size(F.split(F.trim(x), " +")))).alias("words"))
    lines = cut_lineage(lines.dropDuplicates(["key"]))

    runs = repeated_runs(lines)
    upto = Window.partitionBy("key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        runs.distinct().withColumn("reached", F.max("last").over(upto))
        .withColumn("new", (F.col("reached").isNull() | (F.col("first") > F.col("reached") + 1)).cast("int"))
        .withColumn("run", F.sum("new").over(Window.partitionBy("key").orderBy("first", "last")
                                             .rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )
    size = F.size("lines")
    starts = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["last"] + 1))
    ends = F.concat(F.transform("runs", lambda r: r["first"]), F.array(size))
    rest = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice("lines", a + 1, b - a)))
    removed = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0))
    return (
        docs.join(runs, "key", "left").withColumn("lines", _lines(F.col("text")))
        .select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(size).alias("n_lines"),
                removed.alias("n_removed"),
                F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"))
    )
