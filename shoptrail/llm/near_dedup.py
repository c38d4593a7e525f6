"""Near-duplicate documents: links by the Jaccard similarity of five-word shingles.

Documents with the same set of shingles form a class.  Every class gets a MinHash
sample, cut into bands, and an odd sketch: a bitmap in which every sampled value flips
one bit.  The bits in which two sketches differ tell how many samples differ, which is
precise where similarities are high.  A second bitmap, in which every shingle of the set
flips one bit, rules out pairs of short texts exactly: sets differ in at least as many
shingles as their bitmaps in bits.  Classes that share a band are compared in two
steps that never list all pairs of a band:

1. every class with the first class of its band, which joins groups of copies;
2. where a band still holds several components, the classes outside its largest
   component with the others.

Pairs whose sketches are close enough are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.components import components, written
from shoptrail.llm.words import mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
# 50 bands of 6 samples: a pair at the limit shares no band once in 18,000 times.
BANDS, ROWS = 50, 6
# Samples that a sketch holds, those of the bands included, and its size.
SAMPLES, SKETCH_WORDS = 600, 32
# Similarity below which sketches rule a pair out, four standard errors under the limit.
SCREEN = 0.66
# Shingles that a task remembers while it compares full sets, 8 bytes each.
REMEMBERED = 4_000_000


def most_differing_bits(similarity: float, samples: int = SAMPLES, bits: int = 64 * SKETCH_WORDS) -> int:
    """Expected number of differing sketch bits at a similarity."""
    flips = 2 * samples * (1 - similarity)
    return round(bits / 2 * (1 - (1 - 2 / bits) ** flips))


class Signatures:
    """MinHash bands and sketches under fixed random functions.  A sketch holds the bitmap
    of the samples, that of the whole set, and the size of the set."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 1 << 32, (SAMPLES, 1), np.uint32) | np.uint32(1)
        self.offsets = random.integers(0, 1 << 32, (SAMPLES, 1), np.uint32)
        self.salts = random.integers(0, 1 << 63, SAMPLES, np.uint64)

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        samples = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
        for k in range(0, len(short), 512):
            np.minimum(samples, (short[k:k + 512] * self.factors + self.offsets).min(1), out=samples)
        mixed = mix(samples + self.salts)
        bands = mix(mixed[:BANDS * ROWS].reshape(BANDS, ROWS).sum(1, dtype=np.uint64))
        flips = np.bincount((mixed % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
        every = np.bincount((hashes % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
        bits = np.concatenate([flips, every]).astype(np.uint8) & 1
        sketch = np.append(np.packbits(bits, bitorder="little").view("<i8"), len(hashes))
        return bands.view(np.int64), sketch


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signatures = Signatures()
    longs = pa.list_(pa.int64())
    for batch in batches:
        sizes, sets, bands, sketches = [], [], [], []
        for text in batch.column(1):
            hashes = shingles(text.as_py(), SHINGLE_WORDS)
            sizes.append(len(hashes))
            if not len(hashes):
                sets.append(None), bands.append(None), sketches.append(None)
                continue
            both = np.array([hashes.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(hashes))])
            sets.append(both.tobytes())
            band, sketch = signatures(hashes)
            bands.append(band), sketches.append(sketch)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(bands, longs), pa.array(sketches, longs)], ["doc_id", "n_shingles", "same", "bands", "sketch"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough.  Texts come up in many pairs of a task,
    so their sets are remembered until these fill the memory set aside for them."""
    known, held = {}, 0

    def hashes(doc_id: int, text: pa.Scalar) -> np.ndarray:
        nonlocal held
        if doc_id not in known:
            if held > REMEMBERED:
                known.clear()
                held = 0
            known[doc_id] = shingles(text.as_py(), SHINGLE_WORDS)
            held += len(known[doc_id])
        return known[doc_id]

    for batch in batches:
        linked = []
        for a, b, text_a, text_b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(),
                                        batch.column("text_a"), batch.column("text_b")):
            own, theirs = hashes(a, text_a), hashes(b, text_b)
            shared = len(np.intersect1d(own, theirs, assume_unique=True))
            linked.append(100 * shared >= SIMILARITY * (len(own) + len(theirs) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _may_link(x: Column, y: Column) -> Column:
    """Whether two sketches leave open that their sets are similar enough."""
    def differing(first: int) -> Column:
        return sum((F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(first, first + SKETCH_WORDS)), F.lit(0))

    sizes = x[2 * SKETCH_WORDS] + y[2 * SKETCH_WORDS]
    return (((100 + SIMILARITY) * differing(SKETCH_WORDS) <= (100 - SIMILARITY) * sizes)
            & (differing(0) <= most_differing_bits(SCREEN)))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are near duplicates by their full texts (doc_id, text)."""
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked at a similarity of 0.75 or more, and ``component_id`` is the
    smallest id that links reach.  A text of fewer than five words is one shingle; null
    texts and texts without words have none and stay alone.  Rows repeated in the table
    get the same result each; rows with the same id count as one document, and rows
    without an id join a component but add no links of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = written(docs.mapInArrow(
        _sign, "doc_id long, n_shingles long, same binary, bands array<long>, sketch array<long>"), "signatures")
    classes = signed.filter("same is not null").groupBy("same").agg(F.min("doc_id").alias("id"))
    firsts = (signed.join(classes.select("id"), signed.doc_id == F.col("id"), "left_semi")
              .filter("same is not null").dropDuplicates(["doc_id"]))
    sketches = firsts.select(F.col("doc_id").alias("id"), "sketch")
    bands = firsts.select(F.col("doc_id").alias("id"), "bands", "sketch")
    banded = firsts.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "value"))
    leaders = (banded.groupBy("band", "value").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("held"))
               .filter("held > 1").drop("held"))
    banded = written(banded.join(leaders, ["band", "value"]), "bands")

    first_pairs = (
        banded.filter("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
        .join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
        .filter(_may_link(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b")
    )
    texts = written(docs.join(banded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]), "texts")
    links = written(confirmed(first_pairs, texts), "links")
    joined = components(links)

    placed = (banded.join(joined.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    largest = (placed.groupBy("band", "value", "component").agg(F.count(F.lit(1)).alias("held"))
               .groupBy("band", "value").agg(F.max_by("component", F.struct("held", "component")).alias("largest"),
                                             F.count(F.lit(1)).alias("parts"))
               .filter("parts > 1").drop("parts"))
    mixed = written(placed.join(largest, ["band", "value"]).join(bands, "id"), "mixed")
    # Pairs count in the first band that they share, so that none comes up twice.
    shared = F.zip_with("x.bands", "y.bands", lambda a, b: a == b)
    x, y = mixed.filter("component != largest").alias("x"), mixed.alias("y")
    more_pairs = (
        x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.value") == F.col("y.value"))
               & (F.col("x.component") != F.col("y.component"))
               & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") > F.col("y.id")))
               & (F.col("x.id") != F.col("x.leader")) & (F.col("y.id") != F.col("x.leader"))
               & _may_link(F.col("x.sketch"), F.col("y.sketch"))
               & (F.array_position(shared, F.lit(True)) == F.col("x.band") + 1))
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
    )
    joined = components(joined.toDF("a", "b").union(written(confirmed(more_pairs, texts), "links")))

    members = (classes.join(joined, classes.id == joined.node, "left")
               .select("same", F.coalesce("component", "id").alias("component")))
    return (
        signed.select("doc_id", "n_shingles", "same").join(members, "same", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of near duplicates, and
    all rows without an id."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
