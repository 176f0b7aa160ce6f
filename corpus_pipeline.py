"""From raw documents to token ids: a training corpus in five stages.

Each stage takes (spark, docs, folder), works on all that the stage before it
kept, and is written as Parquet and read again before the next one starts.
``folder`` holds the tables a stage needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textcite.llm import decontamination, piece_codec, quality_forest, secret_scan, simhash_trees
from textcite.llm.batches import stored, table
from textcite.llm.queries import PIECES, tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither too short, nor repetitive, nor unusual."""
    return quality_forest.keep_good(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_trees.keep_one_each(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets masked."""
    return secret_scan.mask_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document."""
    return piece_codec.encode_pieces(docs, tokenizer(PIECES))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark items", benchmark_items),
    ("secrets", secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
