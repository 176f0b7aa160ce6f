"""End-to-end batch jobs over text folders, runnable with ``spark-submit``.

Every job reads a folder of text files, writes unquoted ``key TAB value``
text and fails when its output folder already exists (unless it is resuming
its own earlier run).  A failure raises, so ``spark-submit`` exits non-zero.

* ``word_count``         text folder -> ``word TAB freq`` sorted by word; reports total_words
* ``word_count_sharded`` the same in exactly N sorted shards; reports total and unique words
* ``trigram``            ``key TAB text`` folder -> all trigram counts, top 10 in ``out/topN``
* ``citation``           ``citing TAB cited`` folder -> in-degrees, top 10 in ``out/topN``
* ``top_n``              ``item TAB count`` folder -> top n of the summed counts
* ``title_join``         title and count folders -> ``title[id] TAB count`` by the two-line rule
* ``top_words``          word_count, then top_n over its output
* ``most_cited_titles``  citation, then title_join of all titles against ``out/topN``
* ``clean_top_n``        top_n after bad count lines were set aside in a quarantine folder
* ``paper_catalogue``    title, abstract and citation folders -> a Parquet table with one row per paper
* ``validate_counts``    ``item TAB count`` folder -> strict parse, bad lines to a quarantine folder

Count tables are kept once in memory-and-disk storage while both the full
counts and the top-N list are written, so the input is read a single time.
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcite.functions.tokens import strict_long
from textcite.operators import catalogue, citations, ngrams, ranking, titles, words
from textcite.session import materialize
from textcite.sources import fs
from textcite.sources.lines import kv_columns
from textcite.sources.text_files import (
    TOP_FOLDER,
    TOP_MARKER,
    kv_line,
    read_kv_folder,
    read_text_lines,
    write_kv,
    write_kv_sharded,
    write_kv_single,
)


def _ascending(key: str) -> list:
    return [F.col("freq").asc(), F.col(key).asc()]


def _write_lines(spark: SparkSession, lines: DataFrame, folder: str, resume: bool) -> None:
    """Write one ``value`` text column into ``folder``, committing it with ``_SUCCESS``.

    A fresh run refuses an existing folder.  A resumed one finds nothing, or what
    an earlier run left when it stopped before its commit: hidden task output,
    and perhaps some of its part files.  These may lack rows, so they are set
    aside in a hidden subfolder, not deleted.  The new files are written to a
    staging folder, moved in and committed; a resume that stops on the way leaves
    nothing that the next one can't handle.  Visible files that no job writes
    are an error.
    """
    if not (resume and fs.exists(spark, folder)):
        lines.write.mode("errorifexists").text(folder)
        return
    found = fs.visible_entries(spark, folder)
    if foreign := [name for name in found if not name.startswith("part-")]:
        raise RuntimeError(f"{folder} holds files that no job wrote: {foreign[:3]}")
    if found:
        fs.move_into(spark, folder, fs.join(folder, f"_uncommitted-{uuid.uuid4().hex}"))
    staging = fs.join(folder, f"_attempt-{uuid.uuid4().hex}")
    lines.write.mode("errorifexists").text(staging)
    fs.move_into(spark, staging, folder)
    fs.remove_own(spark, staging)
    fs.mark(spark, folder)


def read_count_file_rows(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Read ``key TAB freq`` lines back; the count is after the last tab,
    so a key that holds a tab survives the round trip."""
    lines = read_text_lines(spark, folder, recursive=False)
    freq_text = F.substring_index("line", "\t", -1)
    key_text = F.expr("substring(line, 1, char_length(line) - char_length(substring_index(line, '\t', -1)) - 1)")
    return lines.select(key_text.alias(key), freq_text.cast("long").alias("freq"))


def _count_and_rank(
    spark: SparkSession, counted: DataFrame, key: str, out: str, n: int, resume: bool
) -> DataFrame:
    """Write all counts to ``out`` and the top ``n`` to ``out/topN``; return the top rows."""
    top_dir = fs.join(out, TOP_FOLDER)
    reuse = resume and fs.is_complete(spark, out)
    if reuse:
        table = read_count_file_rows(spark, out, key)
    else:
        table = counted.persist(StorageLevel.MEMORY_AND_DISK)
        rows = table.orderBy(F.col(key).asc())
        _write_lines(spark, rows.select(kv_line(F.col(key), F.col("freq")).alias("value")), out, resume)
    # out is committed (or reused) before the top list is started
    if not (resume and fs.is_complete(spark, top_dir)):
        rows = ranking.top_n(table, key, "freq", n).coalesce(1).sortWithinPartitions(*_ascending(key))
        _write_lines(spark, rows.select(kv_line(F.col(key), F.col("freq")).alias("value")), top_dir, resume)
    if not fs.exists(spark, fs.join(top_dir, TOP_MARKER)):
        fs.mark(spark, top_dir, TOP_MARKER)
    if not reuse:
        table.unpersist()
    return read_count_file_rows(spark, top_dir, key)


def word_count_job(spark: SparkSession, in_dir: str, out: str) -> dict:
    """Word counts of every visible file under ``in_dir``, sorted by word, into ``out``."""
    table = words.word_count(read_text_lines(spark, in_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_kv(table, "word", "freq", out, sort=True)
        totals = words.word_stats(table).first().asDict()
    finally:
        table.unpersist()
    return {"total_words": totals["total_words"]}


def word_count_sharded_job(spark: SparkSession, in_dir: str, out: str, shards: int = 2) -> dict:
    """Word counts in exactly ``shards`` sorted files; reports true total and unique words."""
    table = words.word_count(read_text_lines(spark, in_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_kv_sharded(table, "word", "freq", out, shards)
        totals = words.word_stats(table).first().asDict()
    finally:
        table.unpersist()
    return totals


def trigram_job(spark: SparkSession, in_dir: str, out: str, n: int = 10, resume: bool = False) -> DataFrame:
    """Trigram counts of ``key TAB text`` files into ``out``, the top ``n`` into ``out/topN``.

    With ``resume`` a committed ``out`` is reused and only the top list is
    (re)made; an ``out`` left by a run stopped before its commit is rebuilt.
    Returns the top rows as written.
    """
    ranking.check_n(n)
    counted = ngrams.trigram_count(read_kv_folder(spark, in_dir))
    return _count_and_rank(spark, counted, "trigram", out, n, resume)


def citation_job(spark: SparkSession, in_dir: str, out: str, n: int = 10, resume: bool = False) -> DataFrame:
    """In-degree counts of ``citing TAB cited`` files into ``out``, the top ``n`` into ``out/topN``."""
    ranking.check_n(n)
    counted = citations.citation_count(read_kv_folder(spark, in_dir))
    return _count_and_rank(spark, counted, "id", out, n, resume)


def top_n_job(spark: SparkSession, in_dir: str, out: str, n: int = 10) -> None:
    """Top ``n`` items of an ``item TAB count`` folder after summing repeated items.

    Every count must be a strict 64-bit integer; one bad count fails the job
    before anything is written.  The ranked rows (at most n) are checkpointed
    first, so the failure surfaces there, then written smallest count first.
    """
    ranking.check_n(n)
    kv = read_kv_folder(spark, in_dir)
    freq = strict_long(F.col("value"))
    bad = F.raise_error(F.concat(F.lit("count is not a strict 64-bit integer for item "), F.col("key")))
    checked = kv.select(F.col("key").alias("item"), F.when(freq.isNotNull(), freq).otherwise(bad).alias("freq"))
    top = materialize(ranking.top_n(ranking.sum_by_key(checked, "item", "freq"), "item", "freq", n))
    write_kv_single(top, "item", "freq", out, _ascending("item"))


def clean_top_n_job(spark: SparkSession, in_dir: str, clean_out: str, quarantine_out: str, out: str, n: int = 10) -> None:
    """Top ``n`` items of an ``item TAB count`` folder that may hold bad counts.

    Lines whose count is not a strict 64-bit integer go unchanged to
    ``quarantine_out``, all others to ``clean_out``, which :func:`top_n_job` then
    ranks into ``out``.  Fails before it writes if one of the three exists.
    """
    ranking.check_n(n)
    taken = [folder for folder in (clean_out, quarantine_out, out) if fs.exists(spark, folder)]
    if taken:
        raise FileExistsError(f"output folders exist: {taken}")
    lines = read_text_lines(spark, in_dir)
    valid = strict_long(kv_columns(F.col("line"))[1]).isNotNull()
    for rows, folder in ((lines.where(valid), clean_out), (lines.where(~valid), quarantine_out)):
        rows.select(F.col("line").alias("value")).write.mode("errorifexists").text(folder)
    top_n_job(spark, clean_out, out, n)


def validate_counts_job(spark: SparkSession, in_dir: str, quarantine_out: str) -> DataFrame:
    """Strictly parse an ``item TAB count`` folder and quarantine the lines that fail.

    Invalid lines are written unchanged to ``quarantine_out`` (which must not
    exist); returns every line parsed: ``path``, ``item``, ``freq`` (NULL when
    invalid) and ``valid``.
    """
    lines = read_text_lines(spark, in_dir)
    key, value, _ = kv_columns(F.col("line"))
    freq = strict_long(value)
    parsed = lines.select("path", "line", key.alias("item"), freq.alias("freq"))
    parsed = parsed.withColumn("valid", F.col("freq").isNotNull())
    parsed.where(~F.col("valid")).select(F.col("line").alias("value")).write.mode("errorifexists").text(quarantine_out)
    return parsed.drop("line")


def title_join_job(spark: SparkSession, titles_dir: str, counts_dir: str, out: str) -> None:
    """Join a title folder and a count folder by the two-line rule into ``label TAB value`` lines."""
    title_rows = titles.titles_of(read_kv_folder(spark, titles_dir))
    count_rows = titles.counts_of(read_kv_folder(spark, counts_dir))
    write_kv(titles.pair_join(title_rows, count_rows), "label", "value", out, sort=False)


def paper_catalogue_job(spark: SparkSession, titles_dir: str, papers_dir: str, citations_dir: str, out: str) -> None:
    """Everything that title, abstract and citation folders tell about each paper, as a Parquet table in the new folder ``out``."""
    folders = (read_kv_folder(spark, folder) for folder in (titles_dir, papers_dir, citations_dir))
    catalogue.paper_catalogue(*folders).write.mode("errorifexists").parquet(out)


def top_words_job(spark: SparkSession, in_dir: str, counts_out: str, top_out: str, n: int = 10) -> dict:
    """Word counts into ``counts_out``, then the top ``n`` words from them into ``top_out``."""
    totals = word_count_job(spark, in_dir, counts_out)
    top_n_job(spark, counts_out, top_out, n)
    return totals


def most_cited_titles_job(
    spark: SparkSession, citations_dir: str, titles_dir: str, counts_out: str, report_out: str, n: int = 10
) -> None:
    """Citation counts with their top ``n``, then the title join of all titles against that top list."""
    citation_job(spark, citations_dir, counts_out, n)
    title_join_job(spark, titles_dir, fs.join(counts_out, TOP_FOLDER), report_out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one text or citation batch job.")
    parser.add_argument("job", choices=["word_count", "word_count_sharded", "trigram", "citation", "top_n",
                                        "title_join", "top_words", "most_cited_titles", "validate_counts", "clean_top_n",
                                        "paper_catalogue"])
    parser.add_argument("paths", nargs="+", help="input folder(s), then output folder(s)")
    parser.add_argument("-n", type=int, default=10, help="top-N size (default 10)")
    parser.add_argument("--shards", type=int, default=2)
    parser.add_argument("--resume", action="store_true", help="reuse a committed count folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    p = args.paths
    result = None
    if args.job == "word_count":
        result = word_count_job(spark, p[0], p[1])
    elif args.job == "word_count_sharded":
        result = word_count_sharded_job(spark, p[0], p[1], args.shards)
    elif args.job == "trigram":
        trigram_job(spark, p[0], p[1], args.n, args.resume)
    elif args.job == "citation":
        citation_job(spark, p[0], p[1], args.n, args.resume)
    elif args.job == "top_n":
        top_n_job(spark, p[0], p[1], args.n)
    elif args.job == "title_join":
        title_join_job(spark, p[0], p[1], p[2])
    elif args.job == "top_words":
        result = top_words_job(spark, p[0], p[1], p[2], args.n)
    elif args.job == "validate_counts":
        parsed = validate_counts_job(spark, p[0], p[1])
        result = {"lines": parsed.count(), "invalid": parsed.where(~F.col("valid")).count()}
    elif args.job == "most_cited_titles":
        most_cited_titles_job(spark, p[0], p[1], p[2], p[3], args.n)
    elif args.job == "paper_catalogue":
        paper_catalogue_job(spark, p[0], p[1], p[2], p[3])
    elif args.job == "clean_top_n":
        clean_top_n_job(spark, p[0], p[1], p[2], p[3], args.n)
    if result is not None:
        print(json.dumps(result))


if __name__ == "__main__":
    main()
