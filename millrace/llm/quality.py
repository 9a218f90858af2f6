"""Quality classifier learnt from trusted good texts and unlabelled text.

A linear model over the way characters follow one another and how often words repeat is
fitted by the non-negative unbiased risk of positive-unlabelled learning: unlabelled texts
stand for the mixture of good and bad, and the class prior takes the good share out again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from millrace.llm.words import SPACED, Texts, fingerprints, in_slices, split_words, windows

#: Rows the model is fitted on at most (about), for each of positive and unlabelled texts.
FIT_ROWS = 10_000
_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
           b".", b",", b"!", b"?", b"#*$%&|<>", b"'\"-", b"()[]{}", b":;/\\@=_+~^`"]
_CLASS = np.full(256, 15)
_CLASS[128:192], _CLASS[192:] = 13, 14
for _i, _group in enumerate(_GROUPS):
    _CLASS[list(_group)] = _i


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def text_features(texts: Texts) -> np.ndarray:
    """Per text: shares of character-class pairs, distinct words and 3-word windows, length."""
    n = len(texts)
    lengths = np.diff(texts.offsets)
    owner = np.repeat(np.arange(n, dtype=np.int32), lengths)
    kinds = _CLASS[texts.data].astype(np.int32)
    same = owner[1:] == owner[:-1]
    code = (owner[1:] * 256 + kinds[:-1] * 16 + kinds[1:])[same]
    pairs = np.sqrt(np.bincount(code, minlength=n * 256).reshape(n, 256) / np.maximum(lengths - 1, 1)[:, None])
    words = split_words(texts, SPACED)
    marks = fingerprints(texts.data, words.starts, words.ends, lower=True)
    shares = []
    for width in (1, 3):
        found, of = windows(marks, words.first, width)
        order = np.lexsort((found, of))
        found, of = found[order], of[order]
        new = np.append(True, (found[1:] != found[:-1]) | (of[1:] != of[:-1]))[: len(of)]
        total = np.bincount(of, minlength=n)
        shares.append(np.bincount(of[new], minlength=n) / np.maximum(total, 1))
    return np.column_stack([pairs, *shares, np.log1p(words.counts)])


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3
) -> Model:
    """Minimise prior * R+(P) + max(0, R-(U) - prior * R-(P)) for the logistic loss with Adam.

    When the bracket turns negative the model has begun to learn the positives by heart, and
    the step goes against it instead.
    """
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 0.01
    p, u = (np.column_stack([(x - mean) / scale, np.ones(len(x))]) for x in (positive, unlabelled))
    w, m, v = (np.zeros(p.shape[1]) for _ in range(3))
    for t in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        sp, su = (1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in (zp, zu))
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        part = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        gradient = prior * (p.T @ (sp - 1)) / len(p) + part if negative >= 0 else -part
        gradient[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return Model(w[:-1], float(w[-1]), mean, scale)


def _features(docs: DataFrame, text_col: str) -> np.ndarray:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in in_slices(batches, "text"):
            rows = text_features(texts).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["f"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(extract, "f binary").toArrow()["f"]
    return np.array([np.frombuffer(x.as_py(), np.float32) for x in found], dtype=float).reshape(len(found), -1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", fit_rows: int = FIT_ROWS) -> Model | None:
    """Fit the model; None if there is no positive label or no text to learn from.

    The class prior is the share of good texts among labelled ones. Apart from it, only
    positive labels are used. Larger tables are sampled by a hash of the id.
    """
    counts = labels.agg(F.count(label_col), F.sum(label_col)).first()
    n, good = counts[0], counts[1] or 0
    rows = docs.count()
    if not good or not rows:
        return None
    part = F.pmod(F.xxhash64(id_col, F.lit(5)), F.lit(1_000_000)) / 1_000_000.0
    trusted = labels.filter((F.col(label_col) == 1) & (part < fit_rows / good)).select(id_col).distinct()
    positive = _features(docs.join(trusted, id_col, "left_semi"), text_col)
    if not len(positive):
        return None
    return fit_positive_unlabelled(
        positive, _features(docs.filter(F.coalesce(part, F.lit(0)) < fit_rows / rows), text_col), good / n
    )


def score_quality(docs: DataFrame, model: Model | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the probability that each text is good; NULL counts as an empty text.

    Without a model every text scores 0.5. A column of the score's name is replaced.
    """
    kept = [c for c in docs.columns if c != score_col]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_slices(batches, text_col):
            known = sent.value
            values = known.score(text_features(texts)) if known else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*kept, score_col])

    return docs.select(*kept).mapInArrow(score, docs.select(*kept).schema.add(score_col, "double"))
