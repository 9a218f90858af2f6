"""Store token ids as directly addressable codes, so any token can be read by its position.

An id is cut into 8-bit chunks. The first level holds every id's lowest chunk; a bitmap says
which ids go on, and the next level holds only theirs. The number of set bits before an id is
its place there, found through a directory of counts, so nothing has to be decoded in order.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from millrace.llm.words import LARGE_SLICE_BYTES, SPACED, Texts, Words, fingerprints, in_slices, split_words

BLOCK_BITS = 512
#: Words whose ids a worker remembers before it starts anew.
CACHE_WORDS = 1_000_000
_cache: dict[int, bytes] = {}
#: Words that tokenizers tend to treat by what stands beside them.
_PROBE = "a B ab 1 23 4 . , -- 's don't é ÉÉ ß 漢字 ́x 😀 <s> it's 's' ' ( ) a. .a 1a a1 ▁ Ġ İ Σ ς".split(" ")
_SEGMENT = "part int, segment int, ids array<{}>, first binary, chunks array<binary>, more array<binary>, ranks array<binary>"


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of all levels."""
    chunks, more, ranks = [], [], []
    ids = ids.astype(np.uint32)
    while True:
        chunks.append((ids & 255).astype(np.uint8).tobytes())
        ids = ids >> 8
        bits = np.zeros(-(-max(len(ids), 1) // BLOCK_BITS) * BLOCK_BITS, dtype=np.uint8)
        bits[: len(ids)] = ids > 0
        if not bits.any():
            return chunks, more, ranks
        more.append(np.packbits(bits, bitorder="little").tobytes())
        counts = bits.reshape(-1, BLOCK_BITS).sum(axis=1, dtype=np.int64)
        ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
        ids = ids[ids > 0]


def read_at(chunks, more, ranks, places: np.ndarray) -> np.ndarray:
    """The ids at the given positions, in any order."""
    out = np.zeros(len(places), dtype=np.uint32)
    here, at = np.arange(len(places)), places.astype(np.int64)
    for level, chunk in enumerate(chunks):
        out[here] |= np.frombuffer(chunk, np.uint8)[at].astype(np.uint32) << np.uint32(8 * level)
        if level == len(more):
            break
        words = np.frombuffer(more[level], "<u8")
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        on = (words[word] >> bit) & np.uint64(1) > 0
        here, at, word, bit = here[on], at[on], word[on], bit[on]
        before = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
        for back in range(1, BLOCK_BITS // 64):
            inside = (word % (BLOCK_BITS // 64)) >= back
            before += np.where(inside, np.bitwise_count(words[np.maximum(word - back, 0)]), 0)
        at = np.frombuffer(ranks[level], "<u4")[at // BLOCK_BITS] + before
    return out


@lru_cache(maxsize=2)
def _tokenizer(text: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(text)
    found.no_truncation()
    found.no_padding()
    _cache.clear()
    return found


@lru_cache(maxsize=2)
def splits_at_white_space(text: str) -> bool:
    """Whether a tokenizer gives a text the ids of its words, whatever white space parts them."""
    tokenizer = _tokenizer(text)
    alone = [i for word in _PROBE * 2 for i in tokenizer.encode(word, add_special_tokens=False).ids]
    stops = ["ab", ".", "AB", ","]
    apart = tokenizer.encode("ab. AB,", add_special_tokens=False).ids == [i for w in stops for i in tokenizer.encode(w, add_special_tokens=False).ids]
    return apart and all(tokenizer.encode(f"{gap}{gap.join(_PROBE * 2)}{gap}", add_special_tokens=False).ids == alone for gap in (" ", "\n", " \t\r\v\f "))


def _without_stops(data: np.ndarray, words: Words) -> Words:
    """Cut off a full stop or comma behind a plain letter: it is a word of its own."""
    last, before = data[words.ends - 1], data[np.maximum(words.ends - 2, 0)] | 0x20
    stop = ((last == 0x2E) | (last == 0x2C)) & (words.ends - words.starts > 1) & (before >= 0x61) & (before <= 0x7A)
    at = np.arange(len(stop)) + np.cumsum(stop) - stop
    starts, ends = (np.empty(len(stop) + stop.sum(), np.int64) for _ in range(2))
    starts[at], ends[at] = words.starts, words.ends - stop
    starts[at[stop] + 1], ends[at[stop] + 1] = words.ends[stop] - 1, words.ends[stop]
    return Words(starts, ends, words.first + np.append(0, np.cumsum(stop))[words.first])


def _marks(data: np.ndarray, words: Words, tokenizer: Tokenizer) -> np.ndarray:
    """Fingerprints of words, the same for capitals where the tokenizer doesn't tell them apart.

    Added tokens are found before letters are lowered, so words that may hold one keep their case.
    """
    if tokenizer.encode("ABZ Az", add_special_tokens=False).ids != tokenizer.encode("abz az", add_special_tokens=False).ids:
        return fingerprints(data, words.starts, words.ends)
    marks = fingerprints(data, words.starts, words.ends, lower=True)
    opening = {token.content.encode()[0] for token in tokenizer.get_added_tokens_decoder().values()}
    at = np.flatnonzero(np.isin(data, list(opening)))
    special = np.unique(np.searchsorted(words.starts, at, "right") - 1)
    special = special[special >= 0]
    marks[special] = fingerprints(data, words.starts[special], words.ends[special]) ^ np.uint64(1)
    return marks


def encode_words(texts: Texts, tokenizer: Tokenizer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each with its end, and where each text's begin; only new words are encoded."""
    words = _without_stops(texts.data, split_words(texts, SPACED))
    marks, first, back = np.unique(_marks(texts.data, words, tokenizer), return_index=True, return_inverse=True)
    if len(_cache) > CACHE_WORDS:
        _cache.clear()
    keys = marks.tolist()
    new = [(key, i) for key, i in zip(keys, first.tolist(), strict=True) if key not in _cache]
    for low in range(0, len(new), 10_000):
        some = new[low : low + 10_000]
        spelt = [texts.data[words.starts[i] : words.ends[i]].tobytes().decode() for _, i in some]
        coded = tokenizer.encode_batch_fast(spelt, add_special_tokens=False)
        _cache.update((key, array("I", one.ids).tobytes()) for (key, _), one in zip(some, coded, strict=True))
    known = [_cache[key] for key in keys]
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    pool = np.frombuffer(b"".join(known), np.uint32)
    counts, begins = sizes[back], (np.cumsum(sizes) - sizes)[back]
    before = np.append(0, np.cumsum(counts))
    ids = pool[np.repeat(begins - before[:-1], counts) + np.arange(before[-1])]
    cuts = before[words.first] + np.arange(len(texts) + 1)
    out = np.full(cuts[-1], end_id, np.uint32)
    inside = np.ones(len(out), dtype=bool)
    inside[cuts[1:] - 1] = False
    out[inside] = ids
    return out, cuts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id` and write the ids below `path` by ascending id.

    A row of the files is a segment of consecutive documents. NULL is an empty text; rows with
    a NULL id come first; repeated rows are all written. Where words are encoded alike in any
    text, each worker encodes a word once and remembers its ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, tokenizer = splits_at_white_space(sent.value), _tokenizer(sent.value)
        for segment, (rows, content) in enumerate(in_slices(batches, "text", LARGE_SLICE_BYTES)):
            if by_word:
                coded, first = encode_words(content, tokenizer, end_id)
            else:
                texts = [text or "" for text in rows.column("text").to_pylist()]
                whole = [[*e.ids, end_id] for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                first = np.cumsum([0, *map(len, whole)])
                coded = np.fromiter(chain.from_iterable(whole), np.uint32, first[-1])
            first = first.astype("<i8")
            levels = pack(coded)
            ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("id"))
            yield pa.RecordBatch.from_arrays(
                [rows.column("part").slice(0, 1), pa.array([segment], pa.int32()), ids, pa.array([first.tobytes()], pa.binary()),
                 *(pa.array([level], pa.list_(pa.binary())) for level in levels)],
                ["part", "segment", "ids", "first", "chunks", "more", "ranks"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(tasks, "id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(work, _SEGMENT.format(kind)).write.parquet(path)


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per stored document: its id, start (ids before it in all files), n_tokens and ids_crc32."""
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, first = (batch.column(c)[row].as_py() for c in ("part", "segment", "first"))
                levels = [batch.column(c)[row].as_py() for c in ("chunks", "more", "ranks")]
                first = np.frombuffer(first, "<i8")
                sums = [zlib.crc32(read_at(*levels, np.arange(a, b)).astype("<u4").tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), pa.array([segment] * n, pa.int32()), batch.column("ids")[row].values,
                     pa.array(first[:-1]), pa.array(np.diff(first)), pa.array(sums, pa.int64())],
                    ["part", "segment", "id", "at", "n_tokens", "ids_crc32"],
                )

    found = files.mapInArrow(work, f"part int, segment int, id {kind}, at long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.select("part", "segment", F.octet_length(F.col("chunks")[0]).cast("long").alias("n"))
    starts = totals.select("part", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return found.join(starts, ["part", "segment"]).select(
        F.col("id").alias(id_col), (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
