"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

Words are compared in blocks of equal and next greater length. A block is a matrix of letter
counts; the product of two such matrices gives the squared distance of every pair at once. One
edit changes that distance to two at most, so only those pairs are compared letter by letter.

Blocks are kept small in two ways. One edit leaves a word's first letters or its last ones
alone, so a block holds only words that share either. And a block of many words is cut into
tiles, which are tasks of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from millrace.session import scratch_path

# Functions run on executors are shipped by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words on each side of a tile.
TILE = 1024
#: Letters that a block's words share at their start or end.
SHARED = 3
#: Letters are counted in so many classes; folding letters together never adds distance.
CLASSES = 32
_BLOCK = ["base", "at_end", "shared", "row", "col"]


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _counts(letters: np.ndarray) -> np.ndarray:
    n = len(letters)
    at = np.arange(n)[:, None] * CLASSES + letters % CLASSES
    exact = np.float32 if letters.shape[1] < 1000 else np.float64
    return np.bincount(at.ravel(), minlength=n * CLASSES).reshape(n, CLASSES).astype(exact)


def _within_two(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose letter counts lie at a squared distance of two at most."""
    a, b = _counts(a), _counts(b)
    distance = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.nonzero(distance <= 2)


def one_edit(short: list[str], others: list[str], length: int, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (index in short, index in others) that exactly one edit tells apart.

    Words of `short` have `length` letters, `others` as many or one more. Pairs in an end block
    that share their first letters too are left to the other block.
    """
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    a = _letters(short, length)
    head = min(length // 2, SHARED)
    found = []
    for extra in (0, 1):
        which = np.flatnonzero(sizes == length + extra)
        if not len(which) or not len(a):
            continue
        b = _letters([others[i] for i in which], length + extra)
        i, j = _within_two(a, b)
        if at_end:
            new = (a[i, :head] != b[j, :head]).any(axis=1)
            i, j = i[new], j[new]
        if extra:
            before = np.logical_and.accumulate(a[i] == b[j, :-1], axis=1).sum(axis=1)
            after = np.logical_and.accumulate((a[i] == b[j, 1:])[:, ::-1], axis=1).sum(axis=1)
            near = before + after >= length
        else:
            near = (a[i] != b[j]).sum(axis=1) == 1
        found.append((i[near], which[j[near]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one tile after another, from batches sorted by tile."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
        keys = [rows.column(c).combine_chunks() for c in _BLOCK]
        new = np.zeros(max(len(rows) - 1, 0), dtype=bool)
        for key in keys:
            new |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(new) + 1)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            yield rows.slice(low, high - low)
        held = rows.slice(cuts[-1])
    if held is not None and len(held):
        yield held


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in _tiles(batches):
        left = tile.column("left").to_numpy()
        if left.all() or not left.any():
            continue
        words = np.array(tile.column("word").to_pylist(), dtype=object)
        n = tile.column("n").to_numpy()
        length, at_end = tile.column("base")[0].as_py(), tile.column("at_end")[0].as_py()
        i, j = one_edit(list(words[left]), list(words[~left]), length, at_end)
        if not len(i):
            continue
        a, b, n_a, n_b = words[left][i], words[~left][j], n[left][i], n[~left][j]
        # A pair of equal length meets in both orders; a longer word meets a shorter one once.
        longer = np.fromiter(map(len, b), np.int64, len(b)) > length
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([a, b[longer]]), pa.string()), pa.array(np.concatenate([b, a[longer]]), pa.string()),
             pa.array(np.concatenate([n_b, n_a[longer]]))],
            ["word", "near", "near_n"],
        )


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words one edit apart, in both orders: word, near, near_n.

    `words` holds distinct words of four letters or more and their counts n.
    """
    size = F.char_length("word")
    blocks = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("base")).select(
        "word", "n", "base", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end")
    )
    head = F.least(F.floor(F.col("base") / 2), F.lit(SHARED)).cast("int")
    tail = F.least(F.col("base") - F.floor(F.col("base") / 2), F.lit(SHARED)).cast("int")
    blocks = blocks.withColumn(
        "shared", F.when(F.col("at_end"), F.substring("word", size - tail + 1, tail)).otherwise(F.substring("word", F.lit(1), head))
    )
    key = ["base", "at_end", "shared"]
    large = blocks.groupBy(*key).count().filter(F.col("count") > TILE)
    tiles = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1)).cast("int")
    sized = blocks.join(large, key, "left").select(*key, "word", "n", tiles.alias("tiles"))
    own, every = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"), F.sequence(F.lit(0), F.col("tiles") - 1)
    left = sized.filter(F.char_length("word") == F.col("base")).select(*key, own.alias("row"), F.explode(every).alias("col"), "word", "n", F.lit(True).alias("left"))
    right = sized.select(*key, F.explode(every).alias("row"), own.alias("col"), "word", "n", F.lit(False).alias("left"))
    dealt = left.unionByName(right).repartition(*_BLOCK).sortWithinPartitions(*_BLOCK)
    return dealt.mapInArrow(_near, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's chain of forms leads to.

    Every round doubles the reach. A form is at least twice as frequent as its word, so chains
    are short and end.
    """
    spark = forms.sparkSession
    links = forms
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = scratch_path(spark, "spelling-roots")
        moved = links.join(ahead, "root", "left")
        moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        stored = spark.read.parquet(path)
        links = stored.select("word", "root")
        if stored.filter("moved").isEmpty():
            return links


def group_spellings(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the variants of each word under its most frequent spelling.

    `words` has a row per occurrence. Words of at least `min_length` letters (5 or more) and
    `min_count` occurrences count; NULL and other columns don't. Returns one row per word: n,
    its occurrences; n_near, how many words are one edit away; form, the most frequent of
    these (the first in code-point order among equals) if it has at least `ratio` times the
    word's occurrences, and its form_n; and root, the end of the chain of forms, or the word
    itself.
    """
    if min_length < 5:
        raise ValueError("words of fewer than five letters can't be compared in blocks")
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or chains might not end")
    spark = words.sparkSession
    word = F.col(word_col)
    counted = words.filter(F.char_length(word) >= min_length).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    path = scratch_path(spark, "spelling-words")
    counted.filter(F.col("n") >= min_count).write.parquet(path)
    counted = spark.read.parquet(path)

    best = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    found = counted.join(best, "word", "left")
    enough = -F.col("best.rank") >= ratio * F.col("n")
    path = scratch_path(spark, "spelling-forms")
    found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    roots = _roots(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
