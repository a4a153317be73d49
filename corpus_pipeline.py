"""From raw documents to packed training sequences: each stage works on what the stage before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import contamination, near_duplicates, packing, repeats, toxicity
from eventflow.llm.queries import END_ID, SEQUENCE_TOKENS, table, tokenizer_file
from eventflow.workspace import new_run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A document with a greater share of benchmark words is a copy of the benchmark and goes.
MOST_BENCHMARK = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, doesn't hold to be toxic."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that stand earlier in the corpus; a text that is nothing else goes."""
    kept = repeats.remove_repeats(docs)
    return _with_text(kept.where("n_removed = 0 or n_removed < n_words"), "n_removed > 0", "kept_text")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of test items; a text that is mostly such passages goes."""
    marked = contamination.mark_contamination(docs, table(spark, sf_dir, "benchmark"))
    return _with_text(marked.where(F.col("n_hit") <= F.col("n_words") * MOST_BENCHMARK), "n_hit > 0", "clean_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)


def _with_text(docs: DataFrame, changed: str, text: str) -> DataFrame:
    """Take over the new text, and its length, where it has changed."""
    new = F.expr(changed)
    return docs.withColumns(
        {
            "text": F.when(new, F.col(text)).otherwise(F.col("text")),
            "n_chars": F.when(new, F.length(text).cast("long")).otherwise(F.col("n_chars")),
        }
    ).select(COLUMNS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("benchmark passages", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet and read back for the next."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
