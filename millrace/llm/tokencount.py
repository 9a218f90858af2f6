"""Count a SentencePiece model's tokens from the lengths of space-separated words.

No piece of the model spans the end of a word, so a text has as many tokens as its words have
together. Lengths come from a broadcast table of frequent words, then from a cache in each
worker; only words new to both are encoded. Words never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from millrace.llm.words import LARGE_SLICE_BYTES, Texts, fingerprints, in_slices, split_words

#: Frequent words in the broadcast table, at 9 bytes each.
TABLE_WORDS = 65_536
#: Words a worker remembers before it starts anew.
CACHE_WORDS = 1_000_000
#: Share of the texts that the frequent words are counted on; it sways speed, never results.
SAMPLE = 0.01
_NOT_SPACE = np.arange(256) != 0x20
_MARKER = "▁"
_cache: dict[int, int] = {}


@lru_cache(maxsize=2)
def _model(data: bytes) -> sentencepiece.SentencePieceProcessor:
    _cache.clear()
    return sentencepiece.SentencePieceProcessor(model_proto=data)


def splits_at_spaces(data: bytes) -> bool:
    """Whether words can be encoded one by one: no piece goes on after a word has ended."""
    model = _model(data)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    plain = len(model.encode("a  b ")) == len(model.encode("a")) + len(model.encode(" b")) + 1
    return plain and not any(_MARKER in piece.lstrip(_MARKER) for piece in pieces)


def _encode(model, texts: list[str]) -> list[int]:
    return [len(ids) for ids in model.encode(texts, num_threads=1)]


def word_lengths(data: np.ndarray, starts, ends, marks, table, model) -> np.ndarray:
    """Tokens of each word, looked up in the table and the cache before encoding."""
    known, lengths = table
    if len(known):
        at = np.minimum(np.searchsorted(known, marks), len(known) - 1)
        out = np.where(known[at] == marks, lengths[at], 0).astype(np.int64)
    else:
        out = np.zeros(len(marks), dtype=np.int64)
    missing = np.flatnonzero(out == 0)
    keys = marks[missing].tolist()
    if len(_cache) > CACHE_WORDS:
        _cache.clear()
    new = [(i, key) for i, key in zip(missing.tolist(), keys, strict=True) if key not in _cache]
    words = [data[starts[i] : ends[i]].tobytes().decode() for i, _ in new]
    _cache.update(zip((key for _, key in new), _encode(model, words), strict=True))
    out[missing] = [_cache[key] for key in keys]
    return out


def count_slice(texts: Texts, table, model) -> np.ndarray:
    """Tokens of every text of a slice."""
    words = split_words(texts, _NOT_SPACE)
    totals = np.zeros(len(texts), dtype=np.int64)
    lengths = np.diff(texts.offsets)
    # Runs of spaces join their word, and a literal word marker is a space to the model: such
    # texts are encoded whole. So are texts that begin or end with a space.
    data = texts.data
    odd = np.flatnonzero((data[1:] == 0x20) & (data[:-1] == 0x20))
    odd = np.append(odd, np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)))
    whole = np.zeros(len(texts), dtype=bool)
    whole[np.searchsorted(texts.offsets, odd, "right") - 1] = True
    some = np.flatnonzero(lengths)
    whole[some] |= (data[texts.offsets[some]] == 0x20) | (data[texts.offsets[some + 1] - 1] == 0x20)
    marks = fingerprints(data, words.starts, words.ends)
    use = ~whole[words.text]
    marks, first, back = np.unique(marks[use], return_index=True, return_inverse=True)
    found = word_lengths(data, words.starts[use][first], words.ends[use][first], marks, table, model)
    totals += np.bincount(words.text[use], weights=found[back], minlength=len(texts)).astype(np.int64)
    chosen = np.flatnonzero(whole)
    totals[chosen] = _encode(model, [data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode() for i in chosen])
    return totals


def frequent_words(docs: DataFrame, data: bytes, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints of the most frequent words of a sample, and their token counts."""
    sent = docs.sparkSession.sparkContext.broadcast(data)
    none = (np.zeros(0, np.uint64), np.zeros(0, np.uint8))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in in_slices(batches, "text", LARGE_SLICE_BYTES):
            words = split_words(texts, _NOT_SPACE)
            marks = fingerprints(texts.data, words.starts, words.ends)
            marks, first, counts = np.unique(marks, return_index=True, return_counts=True)
            top = np.argsort(-counts, kind="stable")[:TABLE_WORDS]
            marks, first, counts = marks[top], first[top], counts[top]
            lengths = word_lengths(texts.data, words.starts[first], words.ends[first], marks, none, _model(sent.value))
            columns = [pa.array(marks.view(np.int64)), pa.array(lengths), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["mark", "length", "n"])

    sample = docs.select(F.col(text_col).alias("text")).sample(SAMPLE, seed=1)
    counted = sample.mapInArrow(work, "mark long, length long, n long").filter("length < 256")
    top = counted.groupBy("mark", "length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "mark").limit(TABLE_WORDS).toArrow()
    marks = top["mark"].to_numpy().view(np.uint64)
    order = np.argsort(marks)
    return marks[order], top["length"].to_numpy()[order].astype(np.uint8)


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each whole text, without begin and end tokens.

    NULL and empty texts have none. A column of the count's name is replaced. The model file
    is read here and sent to the workers; it must be one whose pieces end where words do.
    """
    with open(model_path, "rb") as file:
        data = file.read()
    if not splits_at_spaces(data):
        raise ValueError(f"{model_path}: pieces of this model reach over spaces")
    kept = [c for c in docs.columns if c != count_col]
    sent = docs.sparkSession.sparkContext.broadcast((data, frequent_words(docs, data, text_col)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, table = sent.value
        for rows, texts in in_slices(batches, text_col, LARGE_SLICE_BYTES):
            counts = count_slice(texts, table, _model(data))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(counts)], [*kept, count_col])

    return docs.select(*kept).mapInArrow(work, docs.select(*kept).schema.add(count_col, "long"))
