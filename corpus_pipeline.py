"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, sf_dir) and works on everything the stage before it kept;
sf_dir is the folder of the stored tables. run() writes every stage's rows to the shared
checkpoint folder and reads them again, so a lost executor never repeats earlier stages.

The first stage numbers the rows it keeps, and the stages that drop rows go by that number:
ids may be missing, repeated or shared by different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm import decontaminate, mixing, neardup, quality, sharding
from millrace.llm.queries import WORD
from millrace.session import scratch_path
from millrace.sources.tables import read_table

#: A document is rejected if it is less likely than this to be good.
MIN_QUALITY = 0.5
#: Holds each row's number until the last rows are dropped.
ROW = "_row_number"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the others."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    good = quality.score_quality(docs, model, score_col="_quality").filter(F.col("_quality") >= MIN_QUALITY)
    return good.drop("_quality").withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates."""
    dropped = neardup.near_duplicates(docs, id_col=ROW).filter(~F.col("kept")).select(ROW)
    return docs.join(dropped, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), id_col=ROW)
    return docs.join(found.filter("contaminated").select(ROW), ROW, "left_anti").select(docs.columns).drop(ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    mixed = mixing.mix_sources(docs.withColumn("_words", size), size_col="_words")
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return mixed.select(*docs.columns, copies.alias("_copy")).drop("_copy")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the mix into 16 shards; adds shard and slot."""
    return sharding.shuffle_into_shards(docs, 16)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
