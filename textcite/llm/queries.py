"""The text operators applied to the tables of a dataset folder: each query takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcite.llm import (
    decontamination,
    filter_audit,
    piece_codec,
    quality_forest,
    repeated_windows,
    secret_scan,
    simhash_trees,
    site_style_tree,
    token_files,
    warc_files,
)
from textcite.llm.batches import table, work_folder

BYTE_PAIRS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 2


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each one's ids."""
    out = work_folder(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), out, tokenizer(BYTE_PAIRS), END_ID)
    found = token_files.read_token_files(spark, out)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return found.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into pieces and decode them again: digests of the ids and of the decoded texts."""
    encoded = piece_codec.encode_pieces(table(spark, folder, "documents"), tokenizer(PIECES))
    decoded = piece_codec.decode_pieces(encoded, tokenizer(PIECES))
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids, F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of all documents and whether they are kept."""
    found = quality_forest.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    counts = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return found.select(*counts, "base_failed", "kept", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of all documents."""
    found = simhash_trees.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: numbers of the pattern matches, their digest, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    numbers = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]]
    base = F.sha2(joined(of(*secret_scan.KINDS[:3])), 256).alias("base_sha256")
    return found.select("doc_id", *numbers, base, joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages that occur earlier."""
    found = repeated_windows.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    found = site_style_tree.extract_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, normalise them and read the records back."""
    out = work_folder(spark, "archives")
    warc_files.write_archives(table(spark, folder, "pages"), out)
    warc_files.normalise_archives(spark, out)
    return warc_files.read_archives(spark, out).drop("url", "payload")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from all documents, in every order, by language."""
    return filter_audit.audit_filters(filter_audit.judge_texts(table(spark, folder, "documents"), table(spark, folder, "labels")))
