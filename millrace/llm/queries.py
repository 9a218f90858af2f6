"""Corpus jobs over stored tables: each takes (spark, tables) and returns a DataFrame.

`tables` is the folder holding documents.parquet, benchmark.parquet, labels.parquet and
pages.parquet. The jobs run the operators of this package over whole tables with the
settings meant for production and return one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm import decontaminate, mixing, neardup, perplexity, pitmanyor, quality, sharding, tokencount, tokenfiles, webtext
from millrace.session import scratch_path
from millrace.sources.tables import read_table

#: A word: anything between white space.
WORD = r"[^\x20\x09-\x0D]+"


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark passages of 13 words, with how much of them is hit."""
    found = decontaminate.find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    near = F.filter("matches", lambda m: ~m["exact"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        F.size(near).alias("n_near_spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85% of their 3-word shingles, and the one to keep."""
    return neardup.near_duplicates(read_table(spark, tables, "documents"), width=3, percent=85)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Store whole documents in 16 shards and describe each as read back from them.

    Gives its shard of 16, its random place there, and its shard of 17.
    """
    stored = sharding.store_shards(read_table(spark, tables, "documents"), scratch_path(spark, "shards"), 16)
    return stored.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), 17).alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2, 1 takes."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score, learnt from three quarters of the labels."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = quality.train(docs.filter(~held_out), labels.filter(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = tokencount.count_tokens(docs, path)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and describe each as read back from them."""
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenfiles.write_token_files(read_table(spark, tables, "documents"), path, tokenizer, end_id=2)
    return tokenfiles.read_documents(spark, path)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = webtext.extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def documents_by_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the rules keep it."""
    return perplexity.judge(read_table(spark, tables, "documents").select("doc_id", "lang", "text")).drop("lang", "text")


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log probability under a model learnt from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = pitmanyor.score_texts(read_table(spark, tables, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
