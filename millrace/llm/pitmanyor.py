"""Score texts with a hierarchical Pitman-Yor language model.

Every pair of preceding words is a restaurant. Its tables are customers of the restaurant of
the nearer word alone, whose tables are customers of one root, so rare contexts borrow from
shorter ones. All word triples with the same middle word are sent to one group, packed, so a
group holds whole restaurants of both kinds and samples them in memory; only sums per word go
to the root. A first pass seats everyone under a root estimated in each group and gives the
root its customers. The second samples under that root and averages the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from millrace.llm.words import LARGE_SLICE_BYTES, SPACED, Texts, fingerprints, in_slices, mix, split_words
from millrace.session import scratch_path

DISCOUNT = 0.6
STRENGTH = 5.0
BURN_IN = 2
SAMPLES = 3
#: Tokens of a group. A word with more followers has several restaurants, by the word before it.
GROUP_TOKENS = 2_000_000
#: How many frequent words are sent as two bytes instead of eight.
COMMON = 65_000
_RARE = 0xFFFF
#: The mark of the token that ends every text.
END = np.uint64(1)
#: What stands before the first word.
START = np.uint64(2)
#: Stands for all tokens when words are counted.
_ALL = np.uint64(0)


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables taken when customers of a dish sit down; `pull` is the weight of a new table.

    Large parties come in groups of a tenth of those seated, each drawn from one binomial.
    """
    tables = (customers > 0).astype(np.int64)
    seated = tables.copy()
    left = np.flatnonzero(customers > seated)
    while len(left):
        group = np.minimum(-(-seated[left] // 10), customers[left] - seated[left])
        chance = pull[left] / (pull[left] + seated[left] - DISCOUNT * tables[left])
        tables[left] += rng.binomial(group, chance)
        seated[left] += group
        left = left[customers[left] > seated[left]]
    return tables


def _packed(*arrays: np.ndarray) -> bytes:
    raw = np.array([a.nbytes for a in arrays], dtype=np.int64).tobytes() + b"".join(a.tobytes() for a in arrays)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(data: bytes, *kinds: type) -> list[np.ndarray]:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    sizes = np.frombuffer(raw, np.int64, len(kinds))
    begins = 8 * len(kinds) + np.cumsum(sizes) - sizes
    return [np.frombuffer(raw[b : b + s], kind) for b, s, kind in zip(begins, sizes, kinds, strict=True)]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key is found once, in order of the keys, and which of them every key is."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Marks of all words, A-Z lower-cased, with an end after each text, and where texts begin."""
    words = split_words(texts, SPACED)
    marks = fingerprints(texts.data, words.starts, words.ends, lower=True)
    return np.insert(marks, words.first[1:], END), words.first + np.arange(len(words.first))


def _common_words(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent words in order of their marks, their counts, and the number of all tokens."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in in_slices(batches, "text", LARGE_SLICE_BYTES):
            marks, counts = np.unique(_tokens(texts)[0], return_counts=True)
            marks, counts = np.append(marks, [_ALL, START]), np.append(counts, [counts.sum(), len(texts)])
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = rows.select("text").mapInArrow(work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    marks, counts = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    marks, counts = marks[(order := np.argsort(marks))], counts[order]
    return marks, counts, int(counts[marks == _ALL].sum())


def _dealt(rows: DataFrame, kind: str, common: np.ndarray, counts: np.ndarray, groups: int) -> DataFrame:
    """Word triples by the group of their middle word, one row per slice of texts and group.

    `ids` of the slice's texts come with one of its rows.
    """
    shares = -(-counts // GROUP_TOKENS)

    def coded(marks: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(common, marks), len(common) - 1)
        return np.where(common[at] == marks, at, _RARE).astype(np.uint16)

    start = coded(np.array([START]))
    shares = np.append(shares, np.ones(_RARE + 1 - len(shares), dtype=np.int64)).astype(np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_slices(batches, "text", LARGE_SLICE_BYTES):
            marks, first = _tokens(texts)

            def moved(values: np.ndarray, filler: np.ndarray) -> np.ndarray:
                out = np.append(filler, values[:-1])
                out[first[:-1]] = filler
                return out

            codes = [coded(marks)]
            codes += [moved(codes[0], start)]
            codes += [moved(codes[1], start)]
            before = moved(marks, START)
            earlier = moved(before, START)
            # Nothing tells first words apart but their texts.
            owner = np.repeat(np.arange(len(batch)), np.diff(first))
            by = np.where(before == START, np.add.reduceat(marks, first[:-1])[owner], earlier)
            share = mix(by) % shares[codes[1]]
            group = (mix(before + mix(share)) % np.uint64(groups)).astype(np.min_scalar_type(groups))
            order = np.argsort(group, kind="stable")
            ends = np.cumsum(np.bincount(group, minlength=groups))
            learnt = batch.column("learn").to_numpy(zero_copy_only=False).astype(np.uint8)
            packs = []
            for part in np.split(order, ends[:-1]):
                triple = (x for word, code in zip((marks, before, earlier), codes, strict=True) for x in (code[part], word[part[code[part] == _RARE]]))
                packs.append(_packed(np.bincount(owner[part], minlength=len(batch)).astype(np.uint32), learnt, *triple))
            ids = pa.ListArray.from_arrays(pa.array([0] + [len(batch)] * groups, pa.int32()), batch.column("id"))
            block = pa.array(np.full(groups, batch.column("row")[0].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(groups, dtype=np.int32)), block, ids, pa.array(packs, pa.binary())], ["group", "block", "ids", "pack"])

    return rows.mapInArrow(work, f"group int, block long, ids array<{kind}>, pack binary")


class _Restaurants:
    """The restaurants of a group: distinct triples, pairs and words, and the customers of triples."""

    def __init__(self, packs: list[bytes], common: np.ndarray) -> None:
        parts = [_unpacked(p, np.uint32, np.uint8, *[np.uint16, np.uint64] * 3) for p in packs]
        self.counts = [p[0] for p in parts]
        learnt = np.concatenate([np.repeat(p[1], p[0]) for p in parts])

        def marks(column: int) -> np.ndarray:
            codes = np.concatenate([p[column] for p in parts])
            out = common[np.minimum(codes, len(common) - 1)]
            out[codes == _RARE] = np.concatenate([p[column + 1] for p in parts])
            return out

        word, before, earlier = marks(2), marks(4), marks(6)
        room, pair = mix(mix(before) + earlier), mix(mix(before + np.uint64(1)) + word)
        at, self.triple = _distinct(mix(room + mix(pair)))
        self.customers = np.bincount(self.triple, learnt, len(at)).astype(np.int64)
        self.room = _distinct(room[at])[1]
        first, self.pair = _distinct(pair[at])
        first = at[first]
        self.before = _distinct(before[first])[1]
        self.words, self.word = np.unique(word[first], return_inverse=True)
        self.seen = np.bincount(self.word[self.pair], self.customers, len(self.words)).astype(np.int64)

    def sweeps(self, parent: np.ndarray | None, number: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """In each state, the probability of every triple, and the tables that pairs take for each word.

        `parent` is the root's probability of each word; without it, it is estimated from this group.
        """
        rng = np.random.default_rng([seed, len(self.customers)])
        tables = np.minimum(self.customers, 1)
        guests = np.bincount(self.pair, tables).astype(np.int64)
        taken = np.minimum(guests, 1)
        if parent is None:
            served = np.bincount(self.word, taken)
            parent = root_chances(served, np.minimum(served, 1), served.sum(), (served > 0).sum(), (served > 0).sum())
        full = (STRENGTH + np.bincount(self.room, self.customers))[self.room]
        for left in reversed(range(number)):
            near = (STRENGTH + DISCOUNT * np.bincount(self.before, taken))[self.before] * parent[self.word]
            chance = (guests - DISCOUNT * taken + near) / (STRENGTH + np.bincount(self.before, guests))[self.before]
            far = (STRENGTH + DISCOUNT * np.bincount(self.room, tables))[self.room] * chance[self.pair]
            yield (self.customers - DISCOUNT * tables + far) / full, np.bincount(self.word, taken).astype(np.int64)
            if not left:
                return
            tables = seat(self.customers, far, rng)
            guests = np.bincount(self.pair, tables).astype(np.int64)
            taken = seat(guests, near, rng)


def root_chances(customers: np.ndarray, tables: np.ndarray, guests: int, taken: int, known: int) -> np.ndarray:
    """The root's probability of each word; one unknown word is as likely as any without customers."""
    return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * taken) / (known + 1)) / (STRENGTH + guests)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where `learn` is true and score every row.

    Returns per row: the id, n_tokens (words, A-Z lower-cased, and one end), n_known,
    train_tokens, base_score (smoothed word frequencies) and score, both log10 probabilities
    of the whole text. NULL is an empty text, which is one end. Repeated rows are scored, and
    learnt from, one by one. With nothing to learn from, every token is equally likely.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"), F.monotonically_increasing_id().alias("row"))
    common, counts, size = _common_words(rows)
    if not size:
        common, counts = np.array([_ALL]), np.array([0])
    groups = -(-size // GROUP_TOKENS) or 1
    dealt = _dealt(rows, kind, common, np.where(common == _ALL, 1, counts), groups)

    def first_pass(key: tuple, found: pa.Table) -> pa.Table:
        group = key[0].as_py()
        here = _Restaurants(found["pack"].to_pylist(), common)
        _, tables = next(islice(here.sweeps(None, BURN_IN + 1, group), BURN_IN, None))
        shard = (here.words % np.uint64(groups)).astype(np.int64)
        packs = [_packed(here.words[at], tables[at], here.seen[at]) for at in (np.flatnonzero(shard == s) for s in range(groups))]
        return pa.table({"group": pa.array([group] * groups, pa.int32()), "shard": pa.array(range(groups), pa.int32()), "pack": pa.array(packs, pa.binary())})

    def root(key: tuple, found: pa.Table) -> pa.Table:
        parts = [_unpacked(p, np.uint64, np.int64, np.int64) for p in found["pack"].to_pylist()]
        words, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        customers, seen = (np.bincount(at, np.concatenate([p[k] for p in parts]), len(words)).astype(np.int64) for k in (1, 2))
        known = int((seen > 0).sum())
        pull = (STRENGTH + DISCOUNT * known * groups) / (known * groups + 1)
        tables = seat(customers, np.full(len(words), pull), np.random.default_rng([key[0].as_py(), len(words)]))
        packs = [_packed(words[x], customers[x], tables[x], seen[x]) for x in np.split(at, np.cumsum([len(p[0]) for p in parts])[:-1])]
        sums = {"guests": customers.sum(), "taken": tables.sum(), "known": known, "total": seen.sum()}
        once = [1] + [0] * (len(parts) - 1)
        return pa.table({"group": found["group"], "pack": pa.array(packs, pa.binary())} | {k: pa.array([int(v) * x for x in once], pa.int64()) for k, v in sums.items()})

    path = f"{scratch_path(spark, 'pitmanyor')}/root"
    seated = dealt.drop("ids", "block").repartition(groups, "group").groupBy("group").applyInArrow(first_pass, "group int, shard int, pack binary")
    seated.groupBy("shard").applyInArrow(root, "group int, pack binary, guests long, taken long, known long, total long").write.parquet(path)
    stored = spark.read.parquet(path)
    guests, taken, known, total = (x or 0 for x in stored.agg(*(F.sum(c) for c in ("guests", "taken", "known", "total"))).first())

    def second_pass(key: tuple, found: pa.Table) -> pa.Table:
        is_root = pc.is_null(found["block"])
        served = [_unpacked(p, np.uint64, *[np.int64] * 3) for p in found.filter(is_root)["pack"].to_pylist()]
        found = found.filter(pc.invert(is_root)).sort_by("block")
        here = _Restaurants(found["pack"].to_pylist(), common)
        words, customers, tables, seen = (np.concatenate([p[k] for p in served]) for k in range(4))
        order = np.argsort(words)
        parent, seen = root_chances(customers, tables, guests, taken, known)[order], seen[order]
        states = islice(here.sweeps(parent, BURN_IN + SAMPLES, key[0].as_py()), BURN_IN, None)
        score = np.log10(sum(chance for chance, _ in states) / SAMPLES)[here.triple]
        seen = seen[here.word[here.pair]][here.triple]
        base = np.log10((seen + 0.1) / (total + 0.1 * (known + 1)))
        sizes = np.concatenate(here.counts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(owner, x, len(sizes)) for x in (base, score)]
        sums = [sizes, np.bincount(owner, seen > 0, len(sizes)).astype(np.uint32), *sums]
        cuts = np.cumsum([len(c) for c in here.counts])[:-1]
        packs = [_packed(*x) for x in zip(*(np.split(s, cuts) for s in sums), strict=True)]
        return pa.table({"group": found["group"], "block": found["block"], "ids": found["ids"], "pack": pa.array(packs, pa.binary())})

    def gathered(found: pa.Table) -> pa.Table:
        ids = pa.chunked_array([pc.list_flatten(c) for c in found["ids"].chunks])
        parts = [_unpacked(p, np.uint32, np.uint32, np.float64, np.float64) for p in found.sort_by("group")["pack"].to_pylist()]
        tokens, seen, base, score = (np.sum([p[k] for p in parts], axis=0) for k in range(4))
        columns = {"n_tokens": tokens.astype(np.int64), "n_known": seen.astype(np.int64), "train_tokens": np.full(len(ids), total), "base_score": base, "score": score}
        return pa.table({id_col: ids} | columns)

    roots = stored.select("group", F.lit(None).cast("long").alias("block"), F.lit(None).cast(f"array<{kind}>").alias("ids"), "pack")
    scored = dealt.union(roots).repartition(groups, "group").groupBy("group").applyInArrow(second_pass, f"group int, block long, ids array<{kind}>, pack binary")
    return scored.groupBy("block").applyInArrow(gathered, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
