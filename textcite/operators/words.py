"""Word counting over free text: occurrences, totals, per-file views, TF-IDF.

Input is a DataFrame of visible lines (``textcite.sources.lines``).  Words
are exploded first and lower-cased in a plain projection, so lower-casing
stays inside generated code and applies to each token on its own.  Counts are
``groupBy().count()``: Spark aggregates partially before the shuffle, so a
very frequent word costs one row per partition, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcite.functions.tokens import word_tokens
from textcite.session import materialize


def word_occurrences(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row per word occurrence: path, byte_offset, position (1-based), word."""
    exploded = lines.select("path", "byte_offset", F.posexplode(word_tokens(F.col(text))).alias("pos", "w"))
    return exploded.select(
        "path", "byte_offset", (F.col("pos") + 1).cast("int").alias("position"), F.lower("w").alias("word")
    )


def words(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One lower-cased ``word`` row per occurrence, with the ``keep`` columns."""
    exploded = lines.select(*keep, F.explode(word_tokens(F.col(text))).alias("w"))
    return exploded.select(*keep, F.lower("w").alias("word"))


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each distinct word: ``word``, ``freq``."""
    return words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def word_stats(counts: DataFrame) -> DataFrame:
    """Corpus totals from word counts: one row ``total_words``, ``unique_words``.

    Computed with one aggregate over the final counts, so repartitioning or
    partial sums can never inflate them; empty input gives (0, 0).
    """
    return counts.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("total_words"),
        F.count(F.lit(1)).cast("long").alias("unique_words"),
    )


def word_count_by_file(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each word within each file: ``path``, ``word``, ``freq``."""
    return words(lines, text, keep=("path",)).groupBy("path", "word").agg(F.count(F.lit(1)).alias("freq"))


def lines_in_row(line: F.Column) -> F.Column:
    """How many lines a stored row holds: one, plus one per CR that is not its last character."""
    body = F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.char_length(line) - 1)).otherwise(line)
    return F.lit(1) + F.char_length(body) - F.char_length(F.replace(body, F.lit("\r"), F.lit("")))


def word_stats_by_file(rows: DataFrame, text: str = "line") -> DataFrame:
    """Per file: ``lines``, ``total_words`` and ``unique_words``.

    ``rows`` are stored rows each once (``text_rows``): a row's lines are
    counted from its inner CRs and its words need no line split, so lines
    and words come from one de-duplicated scan.  Both sides are aggregated by
    path before they meet, so the join sees one row per file on each side.
    """
    per_file_lines = rows.groupBy("path").agg(F.sum(lines_in_row(F.col(text))).alias("lines"))
    per_file_words = word_count_by_file(rows, text).groupBy("path").agg(
        F.sum("freq").alias("total_words"), F.count(F.lit(1)).alias("unique_words")
    )
    joined = per_file_lines.join(per_file_words, "path", "left")
    return joined.select(
        "path",
        F.col("lines").cast("long").alias("lines"),
        F.coalesce("total_words", F.lit(0)).cast("long").alias("total_words"),
        F.coalesce("unique_words", F.lit(0)).cast("long").alias("unique_words"),
    )


def top_per_group(
    df: DataFrame, group: str, item: str, score: str, n: int, rank: str = "rank"
) -> DataFrame:
    """The ``n`` best rows of each group by ``score`` descending, ties by ``item``.

    ``row_number() <= n`` lets Spark apply a per-partition group limit before
    the shuffle, so each group sends at most ``n`` rows per map task.
    """
    if n <= 0:
        raise ValueError(f"n must be positive, got {n}")
    order = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(item).asc())
    ranked = df.withColumn(rank, F.row_number().over(order))
    return ranked.where(F.col(rank) <= n).withColumn(rank, F.col(rank).cast("int"))


def top_words_per_file(lines: DataFrame, n: int = 10, text: str = "line") -> DataFrame:
    """The ``n`` most frequent words of each file: ``path``, ``rank``, ``word``, ``freq``."""
    ranked = top_per_group(word_count_by_file(lines, text), "path", "word", "freq", n)
    return ranked.select("path", "rank", "word", "freq")


def document_words(docs: DataFrame, key: str = "key", text: str = "value") -> DataFrame:
    """Distinct (``key``, ``word``) pairs: which words occur in which document."""
    return words(docs, text, keep=(key,)).distinct()


def document_frequency(docs: DataFrame, key: str = "key", text: str = "value") -> DataFrame:
    """Number of distinct documents whose text holds each word: ``word``, ``docs``."""
    return document_words(docs, key, text).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))


def tfidf_top_terms(docs: DataFrame, n: int = 5, key: str = "key", text: str = "value") -> DataFrame:
    """The ``n`` highest TF-IDF words of every document.

    tf is the occurrences of a word in the document, df the documents holding
    it, N the documents with at least one word; score = tf * ln(N / df).
    The (document, word) counts are written out once, as three steps read
    them.  So are the df, which leaves both sides of the join as plain shuffles:
    then Spark can split the rows of a word that occurs everywhere.
    """
    tf = materialize(words(docs, text, keep=(key,)).groupBy(key, "word").agg(F.count(F.lit(1)).alias("tf")))
    df = materialize(tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    n_docs = tf.select(key).distinct().agg(F.count(F.lit(1))).scalar()
    scored = tf.join(df, "word").select(
        F.col(key).alias("paper_id"),
        "word",
        (F.col("tf") * F.ln(n_docs.cast("double") / F.col("df"))).alias("score"),
    )
    ranked = top_per_group(scored, "paper_id", "word", "score", n)
    return ranked.select("paper_id", "rank", "word", "score")


def search(docs: DataFrame, text_sought: str, n: int = 10, key: str = "key", text: str = "value") -> DataFrame:
    """The ``n`` documents that match the words of ``text_sought`` best: ``rank``, ``paper_id``, ``score``.

    A document's score is the sum of tf * ln(N / df) over the distinct words
    sought, as in :func:`tfidf_top_terms`; documents without a positive score
    are left out.  Only occurrences of the words sought are shuffled.
    """
    sought = words(docs.sparkSession.range(1).select(F.lit(text_sought).alias(text)), text).distinct()
    found = words(docs, text, keep=(key,)).join(F.broadcast(sought), "word", "left_semi")
    tf = materialize(found.groupBy(key, "word").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.where(F.size(word_tokens(F.col(text))) > 0).select(key).distinct().agg(F.count(F.lit(1))).scalar()
    # as many rows as there are words sought
    scored = tf.join(F.broadcast(df), "word").select(key, (F.col("tf") * F.ln(n_docs.cast("double") / F.col("df"))).alias("s"))
    best = scored.groupBy(F.col(key).alias("paper_id")).agg(F.sum("s").alias("score")).where("score > 0")
    top = best.orderBy(F.col("score").desc(), "paper_id").limit(n)
    # a window over the n rows that are left
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), "paper_id"))
    return top.select(rank.alias("rank"), "paper_id", "score")
