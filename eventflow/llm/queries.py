"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import (
    chat,
    contamination,
    lexical_search,
    licences,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    secrets,
    token_counts,
    token_files,
    toxicity,
)
from eventflow.workspace import new_run_folder, work_root

END_ID = 1
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    work_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the words that stay."""
    kept = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    path = tokenizer_file("byte_bpe_50k.json")
    return packing.pack(table(spark, folder, "documents"), path, END_ID, SEQUENCE_TOKENS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of test items, and a digest of those items' ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = contamination.mark_contamination(docs, table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a short context."""
    path = tokenizer_file("byte_bpe_50k.json")
    return token_counts.count_tokens(table(spark, folder, "documents"), path, TOKEN_LIMIT)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back and list each document's place and checksum."""
    out = new_run_folder(spark, "token-files")
    docs = table(spark, folder, "documents")
    token_files.write_token_files(docs, out, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, out)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with legal roles, rendered turn by turn for training."""
    return chat.format_chats(table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a classifier trained on four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~toxicity.held_out())
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels)).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which known licences each document is or names."""
    return licences.find_licences(table(spark, folder, "documents"))


def lexical_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each test item."""
    return lexical_search.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials stand in each document. A source owns its texts; those in one language count as a repository."""
    docs = table(spark, folder, "documents").withColumn("repository", F.concat_ws("/", "source", "lang"))
    found = secrets.find_secrets(docs, "repository", "source")

    def places(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda x: x["kind"] != "mixed")
    return found.select(
        "doc_id",
        *[number(kind) for kind in ("assign", "access", "hex")],
        F.sha2(places(plain), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"),
    )
