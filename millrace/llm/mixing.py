"""Mix sources to target weights by copying or leaving out whole documents.

Every document of a source gets the same expected number of copies. Pivotal rounding turns
the fractional parts into whole copies: two documents trade words at random until one of them
has a whole number, so the source's total never moves. Leaves of a reduction tree each leave
one undecided document, and those meet at the next level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from millrace.llm.frames import carried
from millrace.session import scratch_path

#: A leaf is held in one task's memory.
LEAF_ROWS = 2_000
FAN_IN = 1_000
MAX_COPIES = 3


def source_targets(
    sizes: DataFrame, source_col: str, size_col: str, weights: tuple[float, ...] = (5, 2, 1), most: int = MAX_COPIES
) -> DataFrame:
    """Per source: its size, row count and target, which never exceeds `most` times its size.

    Weights repeat over the sources in code-point order, NULL last. What a source can't take
    is shared among the others by weight until every target fits.
    """
    per_source = sizes.groupBy(source_col).agg(F.sum(size_col).alias("source_size"), F.count("*").alias("source_rows"))
    rank = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    ranked = per_source.withColumn("weight", weight)
    everything = Window.partitionBy()
    limit, level = F.lit(float(most)) * F.col("source_size"), F.lit(float(most)) * F.col("source_size") / F.col("weight")
    filling = Window.orderBy(level, F.col(source_col).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    # A source is full if raising everyone to its level still leaves words to hand out.
    used = F.sum(limit).over(filling) + level * (F.sum("weight").over(everything) - F.sum("weight").over(filling))
    full = ranked.withColumn("total", F.sum("source_size").over(everything).cast("double")).withColumn(
        "full", used <= F.col("total")
    )
    left = F.col("total") - F.sum(F.when(F.col("full"), limit).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), limit).otherwise(left * F.col("weight") / open_weight)
    return full.select(source_col, "source_size", "source_rows", target.alias("target"))


def settle(sizes: np.ndarray, parts: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round fractional copies to 0 or 1, keeping sum(sizes * parts); one may stay open.

    Returns the parts and the position of the open one, or -1.
    """
    parts, draws, held = parts.astype(float), rng.random(len(parts)), -1
    for i in range(len(parts)):
        if not 1e-9 < parts[i] < 1 - 1e-9:
            parts[i] = round(parts[i])
            continue
        if held < 0:
            held = i
            continue
        a, b, x, y = sizes[held], sizes[i], parts[held], parts[i]
        up, down = min((1 - x) * a, y * b), min(x * a, (1 - y) * b)
        moved = up if draws[i] * (up + down) < down else -down
        x, y = x + moved / a, y - moved / b
        x_open, y_open = 1e-9 < x < 1 - 1e-9, 1e-9 < y < 1 - 1e-9
        parts[held] = x if x_open else round(x)
        parts[i] = y if y_open else round(y)
        held = held if x_open else i if y_open else -1
    return parts, held


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: tuple[float, ...] = (5, 2, 1),
    seed: int = 23,
) -> DataFrame:
    """`docs` with source_size, target and copies: how often the mix takes each row.

    Columns of these names are replaced. A source's copied sizes differ from its target by
    less than one document. Rows of size 0 are taken once. NULL is a source of its own. The
    same rows and seed give the same mix, however they are split over tasks.

    Only ids, sources and sizes go through the reduction tree. Rows equal in all three can stand
    in for one another: they are counted, decided one by one, and dealt the copies in a fixed
    order of their contents.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    away, back = carried(kept)
    key = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(size_col).alias("size")).alias("key")
    counted = docs.select(key).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    counted.write.parquet(f"{(folder := scratch_path(spark, 'mixing'))}/keys")
    keys = spark.read.parquet(f"{folder}/keys").select("key", F.explode(F.sequence(F.lit(1), "rows")).alias("nth"), "key.source", "key.size")
    targets = source_targets(keys.select("source", "size"), "source", "size", weights)
    joined = keys.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")
    rate = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_COPIES)))).otherwise(1.0)
    mark = F.xxhash64(F.lit(seed), "key.id", "size", "nth")
    leaf = F.pmod(F.xxhash64(mark), F.floor(F.col("source_rows") / LEAF_ROWS) + 1)
    open_rows = joined.select(
        "key", "source", "size", "source_size", "target",
        F.floor(rate).cast("long").alias("whole"), (rate - F.floor(rate)).alias("part"),
        leaf.alias("node"), mark.alias("mark"), F.lit(False).alias("open"),
    )
    schema = open_rows.schema

    def reduce_node(final: bool):
        def reduce(group: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("size", "descending"), ("mark", "ascending")])
            node = group[1].as_py()
            rng = np.random.default_rng([seed, node, len(rows)])
            sizes = rows["size"].to_numpy()
            parts, held = settle(sizes, rows["part"].to_numpy(), rng)
            if final and held >= 0:
                parts[held], held = float(parts[held] >= 0.5), -1
            is_open = np.arange(len(rows)) == held
            for name, values in (("part", parts), ("open", is_open)):
                rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))
            return rows
        return reduce

    # Only the undecided rows, one per node, go up the tree.
    nodes = (targets.agg(F.max("source_rows")).first()[0] or 0) // LEAF_ROWS + 1
    settled, level = [], 0
    while True:
        path = f"{folder}/level-{level}"
        open_rows.groupBy("source", "node").applyInArrow(reduce_node(nodes == 1), schema).write.parquet(path)
        done = spark.read.schema(schema).parquet(path)
        settled.append(done.filter(~F.col("open")))
        if nodes == 1:
            break
        nodes = (nodes - 1) // FAN_IN + 1
        open_rows = done.filter("open").withColumn("node", F.floor(F.col("node") / FAN_IN).cast("long"))
        level += 1
    mixed = settled[0]
    for part in settled[1:]:
        mixed = mixed.unionByName(part)
    decided = mixed.groupBy("key").agg(
        F.sum("part").cast("long").alias("extra"), *(F.first(c).alias(c) for c in ("whole", "source_size", "target"))
    )
    # The numbering and the join share one shuffle of the rows.
    nth = F.row_number().over(Window.partitionBy("key").orderBy("content"))
    numbered = docs.select(key, *away, F.xxhash64(*(F.col(f"`{c}`") for c in kept)).alias("content")).withColumn("nth", nth)
    copies = F.col("whole") + (F.col("nth") <= F.col("extra")).cast("long")
    return numbered.join(decided, "key").select(*back, "source_size", "target", copies.alias("copies"))
