"""Quality rules on counts, repetition and character n-gram perplexity.

A modified Kneser-Ney model of four characters per language is counted by Spark over all
texts, every character as it is. An n-gram's code holds its UTF-16 units, so a rare character
beyond 16 bits counts as two; models are sorted arrays of codes. Texts far below or above the
usual perplexity of their language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from millrace.llm.frames import carried
from millrace.llm.words import LARGE_SLICE_BYTES, SPACED, Texts, fingerprints, in_slices, split_words, windows
from millrace.session import scratch_path

ORDER = 4
#: Width of the accepted band beyond the middle half of a language's texts, in its widths.
BAND = 3.0
#: The middle half counts as at least this wide, in natural logarithms of perplexity.
LEAST_WIDTH = 0.1
#: Bits of a character in a code, and how many characters there can be.
BITS = 16
ALPHABET = 1 << BITS
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


class Model(NamedTuple):
    """For each order from 1: sorted codes, log probabilities, and back-off of its contexts."""

    codes: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """UTF-16 units of all texts, and each one's text."""
    data = np.append(texts.data, np.zeros(3, np.uint8))
    at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.searchsorted(at, texts.offsets)))
    units = data[at].astype(np.uint32)
    for more, (least, mask) in enumerate([(0xC0, 0x1F), (0xE0, 0x0F), (0xF0, 0x07)], 1):
        long = np.flatnonzero(data[at] >= least)
        units[long] = data[at[long]] & mask
        for k in range(1, more + 1):
            units[long] = units[long] << 6 | data[at[long] + k] & 0x3F
    if (units >= ALPHABET).any():
        pair = units >= ALPHABET
        first = np.flatnonzero(pair) + np.arange(pair.sum())
        units, owner = np.repeat(units, 1 + pair), np.repeat(owner, 1 + pair)
        units[first] = 0xD800 + (units[first] - ALPHABET >> 10)
        units[first + 1] = 0xDC00 + (units[first + 1] & 0x3FF)
    return units, owner


def gram_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams inside texts, and each one's text."""
    units, owner = characters(texts)
    n = max(len(units) - ORDER + 1, 0)
    codes = np.zeros(n, dtype=np.uint64)
    for k in range(ORDER):
        codes = codes << np.uint64(BITS) | units[k : k + n]
    inside = owner[:n] == owner[ORDER - 1 :] if n else np.zeros(0, bool)
    return codes[inside], owner[:n][inside]


def _ending(codes: np.ndarray, order: int) -> np.ndarray:
    """The last `order` characters of codes."""
    return codes & np.uint64((1 << BITS * order) - 1)


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> Model:
    """Modified Kneser-Ney probabilities from the counts of the longest n-grams."""
    levels = [(codes, counts.astype(float))]
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts the different characters seen before it.
        short, found = np.unique(_ending(levels[0][0], order), return_counts=True)
        levels.insert(0, (short, found.astype(float)))
    model = Model([], [], [], [])
    lower = None
    for order, (grams, seen) in enumerate(levels, 1):
        n = [max(int((seen == k).sum()), 1) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        cuts = np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.05, [0.95, 1.9, 2.9])
        cut = cuts[np.minimum(seen, 3).astype(int) - 1]
        contexts, at = np.unique(grams >> np.uint64(BITS), return_inverse=True)
        total, spare = np.bincount(at, seen), np.bincount(at, cut)
        below = lower[np.searchsorted(levels[order - 2][0], _ending(grams, order - 1))] if order > 1 else 1 / ALPHABET
        lower = (seen - cut) / total[at] + spare[at] / total[at] * below
        for part, value in zip(model, (grams, np.log(lower), contexts, np.log(spare / total)), strict=True):
            part.append(value)
    return model


def log_probabilities(model: Model, codes: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last character, backing off where it is unseen."""
    out, left = np.zeros(len(codes)), np.arange(len(codes))
    for order in range(ORDER, 0, -1):
        grams, contexts = model.codes[order - 1], model.contexts[order - 1]
        wanted = _ending(codes[left], order)
        at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
        hit = grams[at] == wanted
        out[left[hit]] += model.logs[order - 1][at[hit]]
        left, wanted = left[~hit], wanted[~hit] >> np.uint64(BITS)
        at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
        out[left] += np.where(contexts[at] == wanted, model.backoffs[order - 1][at], 0.0)
    out[left] -= np.log(ALPHABET)
    return out


def base_counts(texts: Texts) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every text."""
    n, data = len(texts), texts.data
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(texts.offsets))
    words = split_words(texts, SPACED)
    chars = np.bincount(owner[SPACED[data] & ((data & 0xC0) != 0x80)], minlength=n)
    symbols = np.bincount(owner[_SYMBOL[data]], minlength=n)
    lines = split_words(texts, np.arange(256) != 0x0A)
    marks = fingerprints(data, lines.starts, lines.ends)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    marks, of = marks[filled], lines.text[filled]
    order = np.lexsort((marks, of))
    marks, of = marks[order], of[order]
    copies = np.bincount(of[1:][(marks[1:] == marks[:-1]) & (of[1:] == of[:-1])], minlength=n)
    # Mark the three words of every window that is found again in its text.
    grams, of = windows(fingerprints(data, words.starts, words.ends), words.first, 3)
    begin = np.arange(len(of)) - np.searchsorted(of, of) + words.first[of]
    full = words.counts[of] >= 3
    grams, of, begin = grams[full], of[full], begin[full]
    order = np.lexsort((grams, of))
    same = (grams[order][1:] == grams[order][:-1]) & (of[order][1:] == of[order][:-1])
    again = begin[order][np.append(same, False)[: len(order)] | np.append(False, same)[: len(order)]]
    covered = np.zeros(len(words.starts) + 3, dtype=bool)
    for k in range(3):
        covered[again + k] = True
    repeats = np.bincount(words.text[covered[: len(words.starts)]], minlength=n)
    return [words.counts, chars, symbols, copies, repeats]


def train(docs: DataFrame, text_col: str, lang_col: str) -> dict[str | None, Model]:
    """A model for every language, NULL being one, from all texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in in_slices(batches, "text", LARGE_SLICE_BYTES):
            codes, owner = gram_codes(texts)
            langs = rows.column("lang").dictionary_encode("encode")
            kind = langs.indices.to_numpy()[owner]
            for number, lang in enumerate(langs.dictionary):
                keys, counts = np.unique(codes[kind == number], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "code", "n"]
                )

    chosen = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counted = chosen.mapInArrow(work, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    langs = table["lang"].combine_chunks().dictionary_encode("encode")
    kind, codes, counts = langs.indices.to_numpy(), table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.lexsort((codes, kind))
    ends = np.searchsorted(kind[order], np.arange(len(langs.dictionary) + 1))
    parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return {lang: kneser_ney(codes[at], counts[at]) for lang, at in zip(langs.dictionary.to_pylist(), parts, strict=True)}


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    log_perplexity (per character) and kept; columns of these names are replaced.

    base_failed: under 50 words, or over half of them in repeated 3-word windows. Texts too
    short for an n-gram have no perplexity. NULL is an empty text. Bands come from the
    quartiles of all texts of a language that pass the base rules.
    """
    spark = docs.sparkSession
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c not in (*counts, "base_failed", "log_perplexity", "kept")]
    away, back = carried([c for c in kept if c != text_col])
    sent = spark.sparkContext.broadcast(train(docs, text_col, lang_col))
    rows = docs.select(*away, F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    names = rows.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_slices(batches, "text", LARGE_SLICE_BYTES):
            codes, owner = gram_codes(texts)
            langs = batch.column("lang").to_pylist()
            logs = np.zeros(len(codes))
            for lang in set(langs):
                mine = np.array([x == lang for x in langs])[owner]
                if mine.any():
                    logs[mine] = log_probabilities(sent.value[lang], codes[mine])
            total = np.bincount(owner, minlength=len(texts))
            value = -np.bincount(owner, logs, minlength=len(texts)) / np.maximum(total, 1)
            found = [pa.array(c.astype(np.int64)) for c in base_counts(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found, pa.array(value, mask=total == 0)], [*names, *counts, "log_perplexity"])

    schema = docs.select(*away, F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).schema
    for name in counts:
        schema = schema.add(name, "long")
    path = scratch_path(spark, "perplexity")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows.mapInArrow(work, schema.add("log_perplexity", "double")).withColumn("base_failed", failed).write.parquet(path)
    found = spark.read.parquet(path)
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000))
    bands = found.filter("not base_failed").groupBy(F.col("lang").alias("of")).agg(quartiles.alias("q"))
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_WIDTH)) * BAND
    inside = F.col("log_perplexity").between(F.col("q")[0] - width, F.col("q")[1] + width)
    restored = [F.col("text").alias(c) if c == text_col else back[[k for k in kept if k != text_col].index(c)] for c in kept]
    return found.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        *restored, *counts, "base_failed", "log_perplexity", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")
    )
