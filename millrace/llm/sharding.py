"""Put documents into shards in random order with a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets small enough for one task's
memory; the second shuffles each bucket with Fisher-Yates. Bucket after bucket, a shard then
reads as one random permutation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from millrace.llm.frames import carried

BUCKET_BYTES = 64 << 20


def shard_of(key, shards: int):
    """Rendezvous hashing: the shard with the highest hash of (key, shard) takes the row.

    With one more shard, a row either stays or moves to the new one.
    """
    bids = [F.struct(F.xxhash64(key, F.lit(k)).alias("bid"), F.lit(k).alias("shard")) for k in range(shards)]
    return F.array_max(F.array(*bids))["shard"]


def _shuffled_buckets(
    docs: DataFrame, shards: int, id_col: str, size_col: str | None, text_col: str, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Rows with shard, bucket and their random place in it; the same without place; the number of buckets."""
    kept = _kept(docs)
    size = F.col(size_col) if size_col else F.octet_length(F.col(text_col))
    total = docs.agg(F.sum(F.coalesce(size, F.lit(0)) + 64)).first()[0] or 0
    buckets = int(total // (shards * bucket_bytes)) + 1
    content = F.xxhash64(F.lit(seed), *[F.col(c) for c in kept if c in (id_col, text_col, size_col)])
    placed = docs.select(
        *carried(kept)[0],
        shard_of(F.col(id_col), shards).alias("shard"),
        F.pmod(content, F.lit(buckets)).cast("int").alias("bucket"),
        content.alias("mark"),
    )

    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("mark")
        order = np.random.default_rng([seed, key[0].as_py(), key[1].as_py()]).permutation(len(rows))
        place = pa.array(np.arange(len(rows), dtype=np.int64))
        return rows.take(pa.array(order)).drop_columns(["mark"]).append_column("place", place)

    schema = placed.drop("mark").schema.add("place", "long")
    return placed.groupBy("shard", "bucket").applyInArrow(shuffle, schema), placed, buckets * shards


def _kept(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("shard", "slot")]


def _starts(rows: DataFrame, buckets: int) -> DataFrame:
    """The slot each bucket starts at; sent to the rows, unless very many, so that no text is shuffled for it."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return F.broadcast(starts) if buckets < 100_000 else starts


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    size_col: str | None = None,
    text_col: str = "text",
    seed: int = 17,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """`docs` with two more columns, shard and slot, replacing any of these names.

    The id alone decides the shard; rows with a NULL id share one. Slots number a shard's rows
    from 0 without gaps, in random order. Repeated rows are kept, each with its own slot.
    `size_col` names a column of row sizes in bytes; without it, the text is measured. The
    same rows and seed give the same result.
    """
    shuffled, placed, buckets = _shuffled_buckets(docs, shards, id_col, size_col, text_col, seed, bucket_bytes)
    return shuffled.join(_starts(placed, buckets), ["shard", "bucket"]).select(
        *carried(_kept(docs))[1], "shard", (F.col("start") + F.col("place")).alias("slot")
    )


def store_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 17,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write whole documents to `path`, a file per bucket in slot order, and read them back.

    `path` is a new folder that all executors share. Returns the stored rows with shard and
    slot as shuffle_into_shards gives them; the slot follows from a row's position in its file.
    """
    shuffled, _, buckets = _shuffled_buckets(docs, shards, id_col, None, text_col, seed, bucket_bytes)
    ordered = shuffled.sortWithinPartitions("shard", "bucket", "place").drop("place")
    ordered.write.option("maxRecordsPerFile", 0).partitionBy("shard", "bucket").parquet(path)
    stored = docs.sparkSession.read.schema(ordered.schema).parquet(path)
    placed = stored.withColumn("place", F.col("_metadata.row_index"))
    return placed.join(_starts(stored, buckets), ["shard", "bucket"]).select(
        *carried(_kept(docs))[1], "shard", (F.col("start") + F.col("place")).alias("slot")
    )
