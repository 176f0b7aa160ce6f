"""A stored search index of abstracts.

``build_index`` writes it once; ``search_index`` then answers any list of
searches without reading the abstracts again.  The papers are numbered from the
longest to the shortest and cut into blocks.  An index entry holds the papers of
one block that use one word, and how often the best of them does.  These bests
bound what any paper of a block can score, so blocks that can't hold a result
are never opened.  As long abstracts score high, those that can are the first
ones, and the files are sorted so that reading stops behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcite.operators.ranking import check_n, with_positions
from textcite.operators.words import top_per_group, words
from textcite.session import materialize
from textcite.sources import fs

#: Papers in a block.
BLOCK_PAPERS = 128
#: Sums of the same numbers in another order differ by less than this share.
ROUNDING = 1e-9


def build_index(papers: DataFrame, out: str, key: str = "key", text: str = "value", block_papers: int = BLOCK_PAPERS) -> None:
    """Write an index of all ``papers`` (lines of ``key`` and ``text``) to the new folder ``out``.

    Lines with the same key are one paper.  Fails if the folder exists.
    """
    spark = papers.sparkSession
    if fs.exists(spark, out):
        raise FileExistsError(f"index folder exists: {out}")
    uses = materialize(words(papers, text, keep=(key,)).groupBy(F.col(key).alias("paper_id"), "word").agg(F.count(F.lit(1)).alias("tf")))
    lengths = uses.groupBy("paper_id").agg(F.sum("tf").alias("length"))
    placed = materialize(with_positions(lengths, [F.col("length").desc(), F.col("paper_id").asc()], "place"))
    block = F.floor((F.col("place") - 1) / block_papers).alias("block")
    entries = uses.join(placed.select("paper_id", block), "paper_id").groupBy("word", "block")
    entries = entries.agg(F.max("tf").alias("best"), F.collect_list(F.struct("paper_id", "tf")).alias("papers"))
    entries.orderBy("word", "block").write.parquet(fs.join(out, "entries"))
    uses.groupBy("word").agg(F.count(F.lit(1)).alias("df")).orderBy("word").write.parquet(fs.join(out, "words"))
    placed.agg(F.count(F.lit(1)).alias("papers")).write.parquet(fs.join(out, "totals"))


def search_index(spark: SparkSession, index: str, texts: list[str], n: int = 10) -> DataFrame:
    """The ``n`` papers that match each distinct text best: ``search``, ``rank``, ``paper_id``, ``score``.

    A paper's score is the sum of tf * ln(N / df) over the distinct words of the
    text; papers without a positive score are left out.  Only the entries of the
    words sought are read: first their bests, then the papers of the blocks that
    can hold a result.
    """
    check_n(n)
    searches = spark.createDataFrame([(text,) for text in dict.fromkeys(texts)], "search string")
    sought = words(searches, "search", keep=("search",)).distinct()
    # as many as the texts have words
    known = sorted({row.word for row in sought.collect()})
    total = float(spark.read.parquet(fs.join(index, "totals")).first().papers)
    weights = spark.read.parquet(fs.join(index, "words")).where(F.col("word").isin(known))
    sought = F.broadcast(materialize(sought.join(weights, "word").select("search", "word", F.ln(F.lit(total) / F.col("df")).alias("weight"))))
    entries = spark.read.parquet(fs.join(index, "entries")).where(F.col("word").isin(known))

    part = F.col("best") * F.col("weight")
    blocks = entries.select("word", "block", "best").join(sought, "word").groupBy("search", "block")
    blocks = materialize(blocks.agg(F.sum(part).alias("most"), F.max(part).alias("sure")))
    # n blocks that each hold a paper with this score or more
    least = top_per_group(blocks, "search", "block", "sure", n).where(F.col("rank") == n).select("search", F.col("sure").alias("least"))
    hopeful = blocks.join(F.broadcast(least), "search", "left").where(F.col("least").isNull() | (F.col("most") >= F.col("least") * (1 - ROUNDING)))
    hopeful = materialize(hopeful.select("search", "block"))
    last = hopeful.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0]

    opened = entries.where(F.col("block") <= last).join(sought, "word").join(hopeful, ["search", "block"])
    uses = opened.select("search", "weight", F.inline("papers"))
    scores = uses.groupBy("search", "paper_id").agg(F.sum(F.col("tf") * F.col("weight")).alias("score")).where("score > 0")
    return top_per_group(scores, "search", "paper_id", "score", n).select("search", "rank", "paper_id", "score")
