"""Phrases of any length that recur in a text.

A phrase can only be frequent if all phrases within it are.  So two-word
phrases are counted first, and from then on only places where two frequent
phrases overlap are looked at.  A phrase is known by the numbers of the two
shorter ones it is made of, so the rounds count and join numbers, not text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.operators.ngrams import gram_rows
from textcite.session import rewritten

DEFAULT_MIN_FREQ = 5
#: Up to this length phrases grow by one word in a round; from then on by up to their own length.
WORD_BY_WORD = 8


def _numbered(phrases: DataFrame) -> DataFrame:
    """``phrases``, written out, each with a number of its own."""
    return rewritten(phrases).withColumn("phrase_no", F.monotonically_increasing_id())


def frequent_phrases(lines: DataFrame, min_freq: int = DEFAULT_MIN_FREQ, text: str = "value", word_by_word: int = WORD_BY_WORD) -> DataFrame:
    """All phrases of two or more words that occur ``min_freq`` times or more: ``phrase``, ``words``, ``freq``.

    A phrase is a run of lower-cased n-gram tokens of one line.  Every occurrence
    counts, also overlapping ones; there is no longest length.  The number of
    rounds grows with the logarithm of the longest phrase found.
    """
    if not isinstance(min_freq, int) or isinstance(min_freq, bool) or min_freq < 2:
        raise ValueError(f"min_freq must be a whole number of at least 2, got {min_freq!r}")
    often = F.col("freq") >= min_freq
    count = F.count(F.lit(1)).alias("freq")

    numbered = rewritten(lines.select(text)).withColumn("line_no", F.monotonically_increasing_id())
    pairs = gram_rows(numbered, 2, text, ("line_no",)).select("line_no", F.col("_pos").alias("pos"), F.lower("_gram").alias("phrase"))
    known = _numbered(pairs.groupBy("phrase").agg(count).where(often))
    places = rewritten(pairs.join(known, "phrase").select("line_no", "pos", "phrase_no"))
    words, found = 2, [known.select("phrase", F.lit(2).alias("words"), "freq")]
    while True:
        # the phrase `more` words longer is the one here and the one that starts `more` words on
        longest = 1 if words < word_by_word else words
        starts = places.select("line_no", "pos", F.col("phrase_no").alias("a"), F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("more"))
        ends = places.select("line_no", F.col("pos").alias("end"), F.col("phrase_no").alias("b"))
        longer = starts.withColumn("end", F.col("pos") + F.col("more")).join(ends, ["line_no", "end"])
        counted = _numbered(longer.groupBy("a", "b", "more").agg(count).where(often))
        if counted.isEmpty():
            return reduce(DataFrame.unionByName, found)
        first = known.select(F.col("phrase_no").alias("a"), F.col("phrase").alias("head"))
        last = known.select(F.col("phrase_no").alias("b"), F.col("phrase").alias("tail"))
        phrase = F.expr("concat_ws(' ', head, substring_index(tail, ' ', -more))").alias("phrase")
        named = rewritten(counted.join(first, "a").join(last, "b").select("phrase_no", phrase, (F.lit(words) + F.col("more")).alias("words"), "freq"))
        found.append(named.select("phrase", "words", "freq"))
        whole = counted.where(F.col("more") == longest).select("a", "b", "more", "phrase_no")
        places = rewritten(longer.join(whole, ["a", "b", "more"]).select("line_no", "pos", "phrase_no"))
        words += longest
        known = named.where(F.col("words") == words)
