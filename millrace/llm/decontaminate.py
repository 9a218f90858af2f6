"""Find benchmark passages in a corpus through a positional inverted index.

The corpus is indexed in slices of whole documents. A slice keeps, for every distinct word,
the ascending positions at which it occurs. A phrase is looked up from its rarest word in
the slice: each of that word's positions proposes a place, and the position lists of the
phrase's other words, shifted by their offsets, confirm or refuse it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.words import ALPHANUMERIC, fingerprints, in_slices, split_words, texts_of

WINDOW_WORDS = 13
#: Benchmark words sent to the executors at once; a larger benchmark is searched in blocks.
BLOCK_WORDS = 8_000_000
MATCHES = "array<struct<item:string,start:int,end:int,exact:boolean>>"


class Phrases(NamedTuple):
    """Windows of benchmark words: row i holds lengths[i] word fingerprints, then zeros."""

    words: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    items: list[str | None]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index id and text of documents, slice by slice."""
    for rows, texts in in_slices(batches, "text"):
        words = split_words(texts, ALPHANUMERIC)
        marks = fingerprints(texts.data, words.starts, words.ends, lower=True)
        order = np.argsort(marks, kind="stable")
        terms, counts = np.unique(marks[order], return_counts=True)
        arrays = (words.first.astype("<i8"), terms, np.cumsum(counts, dtype="<i8"), order.astype("<u4"))
        ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("id"))
        yield pa.RecordBatch.from_arrays(
            [ids, *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
            ["ids", "first", "terms", "ends", "postings"],
        )


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional inverted index of all words, one row per slice of documents.

    Columns: ids (the slice's document ids), first (int64: number of words before each
    document, then of all), terms (uint64: sorted distinct words), ends (int64: where each
    word's list ends in postings), postings (uint32: word positions). The last four are
    little-endian arrays. Lower-case and capital A-Z are one. A NULL text has no words.
    The result may be stored and searched many times.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"ids array<{kind}>, first binary, terms binary, ends binary, postings binary"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_index, schema)


def cut_phrases(items: list[str | None], texts: pa.Array, width: int = WINDOW_WORDS) -> Phrases:
    """Every `width` consecutive words of each text; a shorter text is one phrase."""
    content = texts_of(texts)
    words = split_words(content, ALPHANUMERIC)
    marks = fingerprints(content.data, words.starts, words.ends, lower=True)
    counts = words.counts
    per_item = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), per_item)
    start = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + words.first[item]
    lengths = np.minimum(counts[item], width)
    at = start[:, None] + np.arange(width)
    grid = np.append(marks, np.uint64(0))[np.minimum(at, len(marks))]
    grid[np.arange(width) >= lengths[:, None]] = 0
    return Phrases(grid, lengths, item, items)


def match_phrases(
    terms: np.ndarray, ends: np.ndarray, postings: np.ndarray, phrases: Phrases, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places that hold a phrase's words in order with at most `slack` other words between.

    Returns the phrase, the first position and the position after the last, for each place.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(terms) or not len(phrases.item):
        return none, none, none
    width = phrases.words.shape[1]
    used = np.arange(width) < phrases.lengths[:, None]
    rank = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    here = np.flatnonzero(((terms[rank] == phrases.words) | ~used).all(axis=1))
    rank, used, lengths = rank[here], used[here], phrases.lengths[here]
    begins = np.append(0, ends[:-1])
    found = np.where(used, (ends - begins)[rank], np.iinfo(np.int64).max)
    rarest = found.argmin(axis=1)
    row = np.arange(len(here))
    many = found[row, rarest]
    phrase = np.repeat(row, many)
    nth = np.arange(len(phrase)) - np.repeat(np.cumsum(many) - many, many)
    size = len(postings) + 1
    keys = np.repeat(np.arange(len(terms)), ends - begins) * size + postings
    low = postings[begins[rank[row, rarest]][phrase] + nth].astype(np.int64)
    high, spare = low.copy(), np.full(len(low), slack)
    for step in range(1, width):
        for sign in (-1, 1):
            offset = rarest[phrase] + sign * step
            go = np.flatnonzero((offset >= 0) & (offset < lengths[phrase]))
            if not len(go):
                continue
            base = rank[phrase[go], offset[go]] * size
            edge = (low if sign < 0 else high)[go]
            if sign < 0:
                at = np.searchsorted(keys, base + edge) - 1
                gap = np.where(at >= 0, edge - (keys[at] - base) - 1, size)
            else:
                at = np.searchsorted(keys, base + edge, "right")
                gap = np.where(at < len(keys), keys[np.minimum(at, len(keys) - 1)] - base - edge - 1, size)
            (low if sign < 0 else high)[go] += sign * (gap + 1)
            spare[go] -= gap
            keep = spare >= 0
            if not keep.all():
                phrase, low, high, spare = phrase[keep], low[keep], high[keep], spare[keep]
    return here[phrase], low, high + 1


def _spans(text, item, start, end) -> tuple[np.ndarray, ...]:
    """Join places of the same text and item that touch or overlap."""
    order = np.lexsort((start, item, text))
    text, item, start, end = text[order], item[order], start[order], end[order]
    group = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))[: len(text)]
    # Within a group, ends may be compared through a running maximum lifted per group.
    lift = np.cumsum(group) * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + lift)
    new = group | np.append(True, (start + lift)[1:] > reach[:-1])[: len(text)]
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(text)) - 1 if len(at) else at
    return text[at], item[at], start[at], (reach - lift)[last]


def _finder(spark: SparkSession, phrases: Phrases, slack: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that looks the phrases up in slices of an index."""
    sent = spark.sparkContext.broadcast(phrases)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, terms, ends, postings = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), dtype=d)
                    for c, d in (("first", "<i8"), ("terms", "<u8"), ("ends", "<i8"), ("postings", "<u4"))
                )
                ids = batch.column("ids")[i].values
                phrase, start, end = match_phrases(terms, ends, postings, sent.value, slack)
                text = np.searchsorted(first, start, "right") - 1
                whole = end <= first[text + 1]
                phrase, start, end, text = phrase[whole], start[whole], end[whole], text[whole]
                exact = end - start == sent.value.lengths[phrase]
                parts = []
                for flag in (True, False):
                    chosen = exact == flag
                    spans = _spans(text[chosen], sent.value.item[phrase[chosen]], start[chosen], end[chosen])
                    parts.append((*spans, np.full(len(spans[0]), flag)))
                text, item, start, end, exact = (np.concatenate(x) for x in zip(*parts, strict=True))
                order = np.argsort(text, kind="stable")
                text, item, start, end, exact = (x[order] for x in (text, item, start, end, exact))
                matches = pa.StructArray.from_arrays(
                    [
                        pa.array([sent.value.items[k] for k in item], pa.string()),
                        pa.array((start - first[text]).astype(np.int32)),
                        pa.array((end - first[text]).astype(np.int32)),
                        pa.array(exact),
                    ],
                    ["item", "start", "end", "exact"],
                )
                offsets = np.searchsorted(text, np.arange(len(ids) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets), matches)],
                    ["id", "n_words", "matches"],
                )

    return find


def search(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """Per indexed document: id, n_words and its matches with the phrases.

    A match is a span of word positions covered by one item's phrases: exact where the words
    follow one another, not exact where up to `slack` other words stand between them.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInArrow(_finder(index.sparkSession, phrases, slack), f"id {kind}, n_words long, matches {MATCHES}")


def _search_texts(docs: DataFrame, phrases: Phrases, slack: int, id_col: str, text_col: str) -> DataFrame:
    """`search` in an index that isn't stored: each slice is searched where it is indexed.

    In two steps, every task would keep two Python workers and send the index between them.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    find = _finder(docs.sparkSession, phrases, slack)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(lambda batches: find(_index(batches)), f"id {kind}, n_words long, matches {MATCHES}")


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Phrases]:
    """The benchmark's phrases, about BLOCK_WORDS words at a time."""
    items, texts, size = [], [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col))
    for item, text in rows.toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text or "") // 4
        if size >= BLOCK_WORDS:
            yield cut_phrases(items, pa.array(texts, pa.string()))
            items, texts, size = [], [], 0
    yield cut_phrases(items, pa.array(texts, pa.string()))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    slack: int = 2,
    share: float = 0.05,
) -> DataFrame:
    """Judge every document by the benchmark passages it holds.

    A document word is hit if it lies in an exact occurrence of 13 consecutive item words
    (all words of a shorter item). Returns per document row: the id, n_words, n_hit,
    matches (spans by item, near ones marked), items (ids of the items with exact matches,
    sorted as strings) and contaminated: whether at least `share` of the words are hit.
    Texts without words, NULL included, are never contaminated; repeated rows are judged
    one by one; an empty benchmark hits nothing.
    """
    parts = [_search_texts(docs, block, slack, id_col, text_col) for block in _blocks(benchmark, item_col, item_text_col)]
    found = parts[0]
    if len(parts) > 1:
        numbered = [p.withColumn("row", F.monotonically_increasing_id()) for p in parts]
        found = numbered[0]
        for part in numbered[1:]:
            found = found.unionByName(part)
        found = found.groupBy("row").agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("matches")).alias("matches"),
        )
    exact = F.filter("matches", lambda m: m["exact"])
    spans = F.array_sort(F.transform(exact, lambda m: F.struct(m["start"], m["end"])))
    hit = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).alias("n"),
            F.greatest(a["reach"], s["end"]).alias("reach"),
        ),
        lambda a: a["n"],
    )
    found = found.withColumns(
        {"n_hit": hit, "items": F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item"])))}
    )
    judged = (F.col("n_hit") > 0) & (F.col("n_hit") / F.col("n_words") >= share)
    return found.select(
        F.col("id").alias(id_col), "n_words", "n_hit", "matches", "items", judged.alias("contaminated")
    )
