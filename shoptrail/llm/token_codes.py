"""Token ids in directly addressable codes: any token can be read without decoding others.

An id is cut into bytes.  The first level holds the lowest byte of every id and a bitmap
of those that go on; the next level holds one more byte of just these, and so on.  A
directory of ones before every 64 bytes of bitmap turns a position on one level into
the position on the next.

The token table has one row per block of whole documents, in training order: ``shard``
and ``block`` number it, ``shard_start`` counts the ids before it in its shard,
``doc_ids`` and ``doc_ends`` delimit its documents, and ``levels`` holds the codes.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptrail.session import scratch_path

END_ID = 2
BLOCK_TOKENS = 1 << 20
RANK_BYTES = 64
# Encoded words that a process remembers, and as many pieces of words.
MEMO_WORDS = 400_000
# Letters with one code point in every normal form, and the edges between them and ASCII
# characters that are neither letter nor apostrophe.
_LETTER, _OTHER = "A-Za-zÀ-ÖØ-öø-ÿ", "!-&(-@\\[-`{-~"
LETTERS = re.compile(f"[{_LETTER}]+")
EDGES = re.compile(f"(?<=[{_LETTER}])(?=[{_OTHER}])|(?<=[{_OTHER}])(?=[{_LETTER}])")
# Shows whether a tokenizer gives the same ids word by word.
PROBE = "The  Élan of it's (Part-12) x2, isn't\nÀ la carte: re-do ,'so' THEY'LL... <b>A</b> e\u0301t"

TABLE = ("shard int, block int, shard_start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
         "levels array<struct<codes:binary,more:binary,ranks:binary>>")


def encode_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        higher = rest >> np.uint32(8)
        more = np.packbits(higher > 0, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(more), np.arange(0, len(more), RANK_BYTES), dtype=np.int64) \
            if len(more) else np.empty(0, np.int64)
        levels.append({"codes": rest.astype(np.uint8).tobytes(), "more": more.tobytes(),
                       "ranks": (np.cumsum(ones) - ones).astype("<u4").tobytes()})
        rest = higher[higher > 0]
        if not len(rest):
            return levels


def decode_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.frombuffer(levels[0]["codes"], np.uint8).astype(np.uint32)
    at = np.arange(len(ids))
    for depth, (level, deeper) in enumerate(zip(levels, levels[1:]), 1):
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(at), bitorder="little")
        at = at[more.astype(bool)]
        ids[at] |= np.frombuffer(deeper["codes"], np.uint8).astype(np.uint32) << np.uint32(8 * depth)
    return ids


def id_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at one position, read from one byte and one directory entry per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["codes"][position] << (8 * depth)
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            break
        start = byte // RANK_BYTES * RANK_BYTES
        before = int.from_bytes(level["ranks"][4 * (byte // RANK_BYTES):][:4], "little")
        before += int.from_bytes(level["more"][start:byte], "little").bit_count()
        position = before + (level["more"][byte] & (1 << bit) - 1).bit_count()
    return value


class Memo(dict):
    """Values of a function by its argument; once full, those not asked for again make room."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute, self.before = compute, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.before = dict(self)
            self.clear()
        value = self.before.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class WordEncoder:
    """Encodes texts word by word and remembers the words, and their pieces: runs of
    letters and of other characters.

    This needs a tokenizer that lower-cases, drops white space and never joins letters
    to other characters, bar an apostrophe.  With any other, whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(token.content) for token in added) or "(?!)")
        self.pieces, self.words = Memo(self._piece), Memo(self._word)
        self.by_word = self._of_words(PROBE) == self._whole(PROBE)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not LETTERS.fullmatch(piece):
            return self._whole(piece)
        piece = piece.lower()
        known = piece if piece.isascii() else self.as_bytes(piece)[0][0]
        return array("I", [token.id for token in self.model.tokenize(known)]).tobytes()

    def _word(self, word: str) -> bytes:
        if not word.isalpha() and self.special.search(word):
            return self._whole(word)
        if word.isascii():
            word = word.lower()
            if word.isalpha():
                return self.pieces[word]
        return b"".join([self.pieces[piece] for piece in EDGES.split(word)])

    def _of_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self._of_words(text) if self.by_word else self._whole(text)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def _write_blocks(tokenizer_json, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_json.value), np.array([end_id], "<u4").tobytes()
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, ends, ids = [], [], bytearray()

        def coded() -> pa.RecordBatch:
            levels = encode_ids(np.frombuffer(bytes(ids), "<u4"))
            row = {"shard": shard, "block": block, "shard_start": start, "n_tokens": len(ids) // 4,
                   "doc_ids": doc_ids, "doc_ends": ends, "levels": levels}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([
            ("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
            ("levels", pa.list_(pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])))])
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids += encode(text.as_py() or "") + end
                doc_ids.append(doc_id.as_py())
                ends.append(len(ids) // 4)
                if ends[-1] >= BLOCK_TOKENS:
                    yield coded()
                    start, block = start + ends[-1], block + 1
                    doc_ids, ends, ids = [], [], bytearray()
        if doc_ids:
            yield coded()

    return write


def write_tokens(docs: DataFrame, tokenizer: str, path: str, order_by: tuple = ("doc_id",),
                 end_id: int = END_ID) -> None:
    """Encode every text with the tokenizer file, add ``end_id`` after each document and
    write the token table to ``path``, sorted by ``order_by`` over all shards.

    Null texts are empty and leave just the end id.  Rows repeated in the table are
    written as often; null ids come first.  Of ``docs`` only ``doc_id``, ``text`` and
    the order columns are read.  An empty table gives an empty token table.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(Path(tokenizer).read_text())
    order = [f"_order_{i}" for i in range(len(order_by))]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       *(F.col(c).alias(o) if isinstance(c, str) else c.alias(o) for c, o in zip(order_by, order)))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    rows.mapInArrow(_write_blocks(tokenizer_json, end_id), TABLE).write.parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ids, ends = decode_ids(block["levels"]).astype("<u4"), block["doc_ends"]
            starts = [0, *ends[:-1]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "shard": pa.array([block["shard"]] * len(ends), pa.int32()),
                "shard_start": pa.array([block["shard_start"] + s for s in starts], pa.int64()),
                "n_tokens": pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64())})


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table, from its codes: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` of its ids."""
    table = spark.read.parquet(path)
    shards = (table.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
              .withColumn("before", F.sum("held").over(Window.orderBy("shard")) - F.col("held")))
    docs = table.select("shard", "shard_start", "doc_ids", "doc_ends", "levels").mapInArrow(
        _read_blocks, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
    return docs.join(shards, "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"),
                                             "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer: str, order_by: tuple = ("doc_id",)) -> DataFrame:
    """Write the token table of ``docs`` under the shared folder and return its index."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer, path, order_by)
    return token_index(docs.sparkSession, path)
