"""Find and remove benchmark passages in training documents.

Benchmark texts become phrases of ten words.  Every shard of documents gets an index of
its own (``phrase_index``), all phrases are searched in it at once, and the places found
are merged into spans of words to remove.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.components import written
from shoptrail.llm.phrase_index import PhraseIndex
from shoptrail.llm.words import LETTERS, letter_words

PHRASE_WORDS = 10
# Text in a shard, and benchmark text that is searched at a time.
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 32 << 20


class Phrases:
    """The phrases of a block of benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int = PHRASE_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple, set]] = {}
        for name, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in letter_words(text)]
            length = min(size, len(words))
            for k in range(len(words) - length + 1 if words else 0):
                by_length.setdefault(length, {}).setdefault(tuple(words[k:k + length]), set()).add(name)
        self.groups = [(n, np.array(list(p), np.int64), list(p.values())) for n, p in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)

    def search(self, docs: list[np.ndarray]) -> tuple[np.ndarray, list[set]]:
        """Which words of the documents (all in a row) are in a phrase, and the items
        found in each document.

        Only runs of benchmark words that are long enough for a phrase are indexed; no
        phrase can stand elsewhere.
        """
        sizes = np.array([len(d) for d in docs])
        words = np.concatenate([*docs, np.zeros(0, np.int32)])
        hit, found = np.zeros(len(words) + 1, np.int64), [set() for _ in docs]
        if not self.groups or not len(words):
            return hit[:-1].astype(bool), found
        ends = np.cumsum(sizes)
        breaks = np.unique(np.concatenate((ends, np.flatnonzero(words == 0), np.flatnonzero(words == 0) + 1, [0])))
        lengths = np.diff(breaks)
        runs = (lengths >= self.shortest) & (words[breaks[:-1]] > 0)
        starts, lengths = breaks[:-1][runs], lengths[runs]
        if not len(starts):
            return hit[:-1].astype(bool), found
        # Runs one after the other, each followed by the symbol 1.
        room = lengths + 1
        place = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + np.repeat(starts, room)
        text = np.where(place < np.repeat(starts + lengths, room), words[np.minimum(place, len(words) - 1)], 1)
        index = PhraseIndex(text)
        for length, phrases, names in self.groups:
            which, at = index.find(phrases)
            at = place[at]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + length, -1)
            doc = np.searchsorted(ends, at, "right")
            for d, phrase in np.unique(np.stack((doc, which), 1), axis=0).tolist():
                found[d] |= names[phrase]
        return np.cumsum(hit[:-1]) > 0, found


def _spans(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return list(zip(edges[0::2].tolist(), edges[1::2].tolist()))


def _shards(texts: pa.Array) -> Iterator[list[bytes | None]]:
    shard, held = [], 0
    for text in texts:
        shard.append(text.as_py())
        held += len(shard[-1] or b"")
        if held >= SHARD_BYTES:
            yield shard
            shard, held = [], 0
    yield shard


class Found(NamedTuple):
    """A document after a search."""
    text: bytes | None
    n_words: int
    spans: list[tuple[int, int]]
    items: list[str]


def _search(texts: pa.Array, block: Phrases, earlier: Iterable[dict]) -> Iterator[Found]:
    """What the block's phrases find in every document, with what ``earlier`` blocks found."""
    number, earlier = block.vocabulary.get, iter(earlier)
    for shard in _shards(texts):
        docs = []
        for text in shard:
            words = letter_words(text)
            docs.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
        hits, items = block.search(docs)
        end = 0
        for text, doc, names, known in zip(shard, docs, items, earlier):
            start, end = end, end + len(doc)
            hit = hits[start:end]
            for span in known["spans"]:
                hit[span["first"]:span["end"]] = True
            yield Found(text, len(doc), _spans(hit), sorted({*names, *known["items"]} - {None}))


def _phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of bounded size, at least one."""
    rows = benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    items, held, first = [], 0, True
    for name, text in rows.toLocalIterator():
        items.append((name, bytes(text)))
        held += len(text)
        if held >= BLOCK_BYTES:
            yield Phrases(items)
            items, held, first = [], 0, False
    if items or first:
        yield Phrases(items)


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def _span_array(found: list[Found]) -> pa.Array:
    return pa.array([[{"first": a, "end": b} for a, b in f.spans] for f in found], SPANS)


def _search_all(docs: DataFrame, benchmark: DataFrame, finish: Callable[[pa.RecordBatch, list[Found]], pa.RecordBatch],
                schema: T.StructType | str) -> DataFrame:
    """``finish`` applied to the documents and all that was found in them.

    The driver and every task hold one block of phrases at a time.  A benchmark of more
    blocks takes one pass over the documents for each; what the passes before found
    stands beside the documents in a written table."""
    spark, width, text_at = docs.sparkSession, len(docs.columns), docs.columns.index("text")
    state = f"found_{uuid.uuid4().hex}"
    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
    marked = T.StructType([*docs.schema.fields, T.StructField(state, T.StructType([
        T.StructField("spans", T.ArrayType(span)), T.StructField("items", T.ArrayType(T.StringType()))]))])

    def mark(batch: pa.RecordBatch, found: list[Found]) -> pa.RecordBatch:
        both = pa.StructArray.from_arrays([_span_array(found), pa.array([f.items for f in found], pa.list_(pa.string()))], ["spans", "items"])
        return pa.RecordBatch.from_arrays([*batch.columns[:width], both], [*batch.schema.names[:width], state])

    def search_with(phrases: Phrases, then: Callable) -> tuple[Broadcast, Callable]:
        shared = spark.sparkContext.broadcast(phrases)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier = batch.column(width).to_pylist() if batch.num_columns > width else repeat({"spans": [], "items": []})
                yield then(batch, list(_search(batch.column(text_at).cast(pa.binary()), shared.value, earlier)))

        return shared, search

    blocks = _phrase_blocks(benchmark)
    phrases = next(blocks)
    for following in blocks:
        shared, search = search_with(phrases, mark)
        docs = written(docs.mapInArrow(search, marked), "benchmark_hits")
        shared.unpersist()
        phrases = following
    return docs.mapInArrow(search_with(phrases, finish)[1], schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``spans`` (first word and the word
    after the last, merged) and ``items`` (ids of the benchmark items found, sorted).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
    A benchmark text is found by any ten words in a row; one of fewer words by all of
    them.  Null and empty texts on either side have no words and match nothing.  Items
    without an id mark words but are not listed.  Rows repeated in a table are treated
    one by one; items of the same id count as one.
    """
    def rows(batch: pa.RecordBatch, found: list[Found]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([f.n_words for f in found], pa.int64()), _span_array(found),
            pa.array([f.items for f in found], pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return _search_all(texts, benchmark, rows, "doc_id long, n_words long, spans array<struct<first:long,end:long>>, items array<string>")


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(LETTERS))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark passages cut out of ``text`` (and ``n_chars``, where
    there is such a column, counted anew).  A document that consists of nothing else is
    dropped; documents without a passage come through as they are."""
    columns = docs.columns

    def cut(batch: pa.RecordBatch, found: list[Found]) -> pa.RecordBatch:
        texts = pa.array([_cut(f.text, f.spans) if f.spans else f.text for f in found], pa.binary()).cast(pa.string())
        keep = [sum(b - a for a, b in f.spans) < f.n_words or not f.spans for f in found]
        changed = {"text": texts, "n_chars": pc.utf8_length(texts)}
        fields = [batch.schema.field(n) for n in range(len(columns))]
        arrays = [changed[c].cast(f.type) if c in changed else batch.column(n) for n, (c, f) in enumerate(zip(columns, fields))]
        return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields)).filter(pa.array(keep, pa.bool_()))

    return _search_all(docs, benchmark, cut, T.StructType(docs.schema.fields))
