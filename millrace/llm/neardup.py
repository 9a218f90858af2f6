"""Group near-duplicate documents by SetSketch registers of their word shingles.

A register holds the exponentially spaced, truncated minimum of a hash over a text's
shingles, so sketches of parts merge by maximum and equal registers speak for similar sets.
Documents that agree on a band of registers are candidates; a likelihood estimate over all
registers drops the hopeless ones, and full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from millrace.llm.words import SPACED, Texts, fingerprints, in_slices, mix, split_words, windows
from millrace.session import scratch_path

REGISTERS = 100
BAND = 5
BASE = 1.001
RATE = 20.0
#: Counters for how common shingles are; more of them only save comparisons.
SLOTS = 1 << 20
#: Members of a group's largest component that the others are compared with before the full search.
DRAWN = 8
#: Rows of a shingle's group that one task compares with the rest of it.
PART_ROWS = 1000
#: Bits that tell which texts are needed again; more of them only save work.
NEEDED_BITS = 1 << 26
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of every text, and where each text's begin."""
    words = split_words(texts, SPACED)
    marks = fingerprints(texts.data, words.starts, words.ends, lower=True)
    found, owner = windows(marks, words.first, width)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)]
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row per set."""
    out = np.empty((len(first) - 1, REGISTERS), dtype=np.uint16)
    for k, factor in enumerate(_FACTORS):
        hashed = shingles * factor
        hashed ^= hashed >> np.uint64(32)
        hashed *= factor
        lowest = np.minimum.reduceat(hashed, first[:-1])
        wait = -np.log1p(-(lowest.astype(float) + 0.5) / 2.0**64 * (1 - 2.0**-53)) / RATE
        out[:, k] = np.clip(np.floor(1 - np.log(np.maximum(wait, 1e-300)) / np.log(BASE)), 0, 65535)
    return out


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of sketched sets of known sizes.

    A register is higher in a with probability (n_a - shared) / union, higher in b likewise,
    and equal otherwise; the similarity that makes the three counts likeliest is sought on a grid.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    best, value = np.full(len(a), -np.inf), np.zeros(len(a))
    for j in np.linspace(0.005, 0.995, 100):
        u, v = ((n - j * m) / (n + m) for n, m in ((n_a, n_b), (n_b, n_a)))
        fits = np.minimum(n_a, n_b) >= j * np.maximum(n_a, n_b)
        chance = above * np.log(np.maximum(u, 1e-9)) + below * np.log(np.maximum(v, 1e-9)) + equal * np.log(j)
        better = fits & (chance > best)
        best, value = np.where(better, chance, best), np.where(better, j, value)
    return value


def sketch(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per row: id, n_shingles, content (128-bit mark of the set) and its registers."""
    kind = docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in in_slices(batches, "text"):
            shingles, first = shingle_sets(texts, width)
            counts = np.diff(first)
            some = np.flatnonzero(counts)
            content, regs = [None] * len(rows), [None] * len(rows)
            if len(some):
                begins = np.append(first[some], len(shingles))
                sums = [np.add.reduceat(mix(shingles + np.uint64(s)), begins[:-1]) for s in (1, 2)]
                for i, mark, row in zip(some, np.column_stack(sums), registers(shingles, begins), strict=True):
                    content[i], regs[i] = mark.tobytes(), row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(counts.astype(np.int64)), pa.array(content, pa.binary()), pa.array(regs, pa.binary())],
                ["id", "n_shingles", "content", "registers"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(work, f"id {kind}, n_shingles long, content binary, registers binary")


def _full_sets(docs: DataFrame, id_col: str, text_col: str, wanted: DataFrame, width: int) -> DataFrame:
    """node and its shingles for all wanted nodes, and for the few others that share their bits.

    The bits are small enough to send everywhere, so no text is shuffled to find the wanted ones.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(NEEDED_BITS))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    found = wanted.groupBy(F.floor(place / 64).alias("at")).agg(F.bit_or(flag).alias("bits")).toArrow()
    needed = np.zeros(NEEDED_BITS // 64, np.int64)
    needed[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(needed)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("place").to_numpy()
                yield batch.filter(pa.array(sent.value[at // 64] >> (at % 64) & 1 == 1))

        for rows, texts in in_slices(chosen(), "text"):
            shingles, first = shingle_sets(texts, width)
            sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    source = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")).filter("node is not null")
    kind = source.schema["node"].dataType.simpleString()
    return source.withColumn("place", place).mapInArrow(work, f"node {kind}, shingles binary").dropDuplicates(["node"])


def _hopeful(pairs: DataFrame, about: DataFrame, percent: int, errors: int = 5) -> DataFrame:
    """The pairs whose sketches put them at most `errors` standard errors below the threshold.

    At five, no true link is lost in practice. about: node, registers, n.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.array([np.frombuffer(r.as_buffer(), np.uint16) for r in batch.column(c)]) for c in ("regs_a", "regs_b"))
                value = likely_similarity(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
                slack = errors * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
                yield batch.select(["a", "b"]).filter(pa.array(value >= percent / 100 - slack))

    known = pairs.join(about.toDF("a", "regs_a", "n_a"), "a").join(about.toDF("b", "regs_b", "n_b"), "b")
    return known.mapInArrow(judge, pairs.select("a", "b").schema)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least `percent` of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(check, pairs.schema)


def _merge(labels: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Give every node the smallest component its links reach. labels: node, component."""
    spark = labels.sparkSession
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = labels.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    others = labels.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    # Links between components, so that earlier merges are never walked again.
    edges = both.join(ends, "a").join(others, "b").filter("of_a <> of_b").select("of_a", "of_b").distinct()
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    roots = edges.select(F.col("of_a").alias("old")).distinct().withColumn("new", F.col("old"))
    step = 0
    while True:
        near = edges.join(roots, F.col("of_b") == F.col("old")).groupBy("of_a").agg(F.min("new").alias("low"))
        lower = roots.join(near, F.col("old") == F.col("of_a")).select("old", F.col("new").alias("was"), F.least("new", "low").alias("via"))
        jump = roots.select(F.col("old").alias("via"), F.col("new").alias("jumped"))
        lower.join(jump, "via").select("old", F.least("via", "jumped").alias("new"), "was").write.parquet(f"{folder}/roots-{step}")
        reached = spark.read.parquet(f"{folder}/roots-{step}")
        roots = reached.select("old", "new")
        if reached.filter("new <> was").isEmpty():
            break
        step += 1
    joined = labels.join(roots, F.col("component") == F.col("old"), "left")
    joined.select("node", F.coalesce("new", "component").alias("component")).write.parquet(f"{folder}/labels")
    return spark.read.parquet(f"{folder}/labels")


def _open_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """node, component and band of all members of bands that still span several components."""
    placed = members.join(labels, "node")
    spans = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(spans.filter("low <> high").select("band"), "band").select("node", "component", "band")


def _drawn_pairs(members: DataFrame) -> DataFrame:
    """Members outside their group's largest component, each with up to DRAWN from inside it.

    Every band draws others. members: node, component, band.
    """
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("size", "component")).alias("main")).filter("main.size > 2")
    placed = members.join(largest.select("band", F.col("main.component").alias("main")), "band")
    part = F.pmod(F.xxhash64("node"), F.lit(DRAWN)).alias("part")
    drawn = placed.filter("component = main").groupBy("band", part).agg(F.min_by("node", F.xxhash64("node", "band")).alias("other"))
    # Linked sets share nine bands on average, and less than three in one case of 500.
    near = placed.filter("component <> main").groupBy("node", "main").agg(F.collect_list("band").alias("bands")).filter(F.size("bands") > 2)
    met = near.select("node", F.explode("bands").alias("band")).join(drawn, "band")
    return met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _holders(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle, at most; shingles share SLOTS counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for s in batch.column("shingles"):
                np.add.at(total, _slot(np.frombuffer(s.as_buffer(), np.uint64)), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "held"])

    held = sets.select("shingles").mapInArrow(count, "slot long, held long").groupBy("slot").agg(F.sum("held").alias("held")).toArrow()
    out = np.zeros(SLOTS, np.int64)
    out[held.column("slot").to_numpy()] = held.column("held").to_numpy()
    return out


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(SLOTS)).astype(np.int64)


def _close_pairs(left: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """All pairs from different components that can share `percent` of their union.

    Shingles are ordered from rare to common. The first one that two sets share has all others
    they share behind it in both, so it stands near the front of either set, and only the
    fronts are joined. left: node, component.
    """
    sets = sets.join(left, "node")
    held = _holders(sets)

    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                found, behind, owner, sizes = [], [], [], []
                for i, s in enumerate(rows.column("shingles")):
                    s = np.frombuffer(s.as_buffer(), np.uint64)
                    often, n = held[_slot(s)], len(s)
                    front = np.lexsort((s, often))[: n + percent * n // -100 + 1]
                    place = np.flatnonzero(often[front] > 1)
                    found.append(s[front[place]].view(np.int64))
                    behind.append(n - place)
                    owner.append(np.full(len(place), i))
                    sizes.append(np.full(len(place), n))
                found, behind, owner, sizes = (np.concatenate(x).astype(np.int64) for x in (found, behind, owner, sizes))
                whose = rows.select(["node", "component"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([*whose.columns, *map(pa.array, (found, behind, sizes))], ["node", "component", "shingle", "behind", "n"])

    schema = left.schema.add("shingle", "long").add("behind", "long").add("n", "long")
    sets.select("node", "component", "shingles").mapInArrow(fronts, schema).write.parquet(f"{folder}/fronts")
    front = left.sparkSession.read.parquet(f"{folder}/fronts")
    # A group's largest component isn't compared with itself, and large groups are dealt out in parts.
    groups = front.groupBy("shingle", "component").agg(F.count("*").alias("size")).groupBy("shingle").agg(
        F.max_by("component", "size").alias("main"), F.count("*").alias("components"),
        F.ceil(F.sum("size") / PART_ROWS).cast("int").alias("parts"),
    ).filter("components > 1").drop("components")
    rows = front.join(groups, "shingle").withColumn("in_main", F.col("component") == F.col("main"))
    one, every = F.array(F.pmod(F.xxhash64("node"), "parts").cast("int")), F.sequence(F.lit(0), F.col("parts") - 1)
    small = rows.filter(F.col("behind") * (100 + percent) >= 2 * percent * F.col("n")).select(
        "shingle", F.col("in_main").alias("from_main"), F.explode(F.when(F.col("in_main"), one).otherwise(every)).alias("part"),
        F.struct("node", "component", "behind", "n").alias("x"),
    )
    large = rows.withColumn("from_main", F.explode(F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))).select(
        "shingle", "from_main", F.explode(F.when(F.col("from_main"), every).otherwise(one)).alias("part"),
        F.struct("node", "component", "behind", "n").alias("y"),
    )
    enough = F.least("x.behind", "y.behind") * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n"))
    met = small.join(large, ["shingle", "from_main", "part"]).filter("x.n <= y.n and x.component <> y.component").filter(enough)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Per row: the id, n_shingles, component_id and kept.

    Texts are linked if their sets of `width`-word shingles (A-Z lower-cased; a shorter text
    is one shingle) share at least `percent` of their union; component_id is the smallest id
    reachable over links, and kept marks that document. Texts without words, NULL included,
    are linked with nothing. Rows that repeat an id count as one document; a row with a NULL
    id belongs to its equals' component, or to none (and is kept).

    Equal sets are joined first. Then each member of a band's group is compared with the group's
    first and last member in an order that all bands share, which joins large groups with few
    pairs. Members left outside a group's largest component are compared with some drawn from it,
    since most have many links there. Whatever then shares a band across components is compared in full.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "neardup")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(sketch(docs, id_col, text_col, width), "sketches")
    classes = sketches.filter("content is not null").groupBy("content").agg(F.min("id").alias("node"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n"))
    classes = stored(classes, "classes")
    nodes = classes.filter("node is not null").dropDuplicates(["node"])
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", 2 * k * BAND + 1, 2 * BAND)) for k in range(REGISTERS // BAND)])
    members = nodes.select("node", F.explode(bands).alias("band"))
    order = F.xxhash64("node")
    groups = members.groupBy("band").agg(F.min_by("node", order).alias("p"), F.max_by("node", order).alias("q")).filter("p <> q")
    members = stored(members.join(groups, "band"), "members")
    sets = stored(_full_sets(docs, id_col, text_col, members.select("node"), width), "sets")
    about = nodes.select("node", "registers", "n")

    def confirmed(pairs: DataFrame, name: str, errors: int = 5) -> DataFrame:
        # Stored in between, so that no task keeps a Python worker for each of the two tests.
        likely = stored(_hopeful(pairs, about, percent, errors), f"{name}/likely")
        return stored(_linked(likely, sets, percent), f"{name}/links")

    met = members.select("node", F.explode(F.array("p", "q")).alias("pivot")).filter("node <> pivot")
    pairs = met.select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct()
    links = confirmed(pairs, "first")
    labels = _merge(nodes.select("node", F.col("node").alias("component")), links, f"{folder}/first")
    left = stored(_open_groups(members.select("node", "band"), labels), "open")
    links = confirmed(_drawn_pairs(left), "drawn", errors=1)
    if not links.isEmpty():
        labels = _merge(labels, links, f"{folder}/drawn")
        left = stored(_open_groups(left.select("node", "band"), labels), "still-open")
    pairs = _close_pairs(left.select("node", "component").distinct(), sets, percent, f"{folder}/last")
    links = confirmed(pairs, "last")
    if not links.isEmpty():
        labels = _merge(labels, links, f"{folder}/last")
    known = classes.select("content", "node").join(labels, "node").select("content", "component")
    found = sketches.join(known, "content", "left")
    component = F.when(F.col("content").isNull(), F.col("id")).otherwise(F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )
