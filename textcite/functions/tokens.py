"""Column expressions for tokens, n-grams, labels and strict number parsing.

Two tokenizers exist.  Words are maximal runs of characters other than the
delimiters below; n-gram tokens also split on full stop and colon, so the word
counter keeps ``dog`` and ``dog.`` apart while n-grams see ``dog`` twice.  The
double quote, no-break space and zero-width space are not delimiters.  Tokens
are lower-cased one at a time, after splitting, so a final capital sigma
becomes a final small sigma exactly where a token ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens: runs of anything but CR, LF, tab, comma, pipe, parentheses,
# angle brackets, space and apostrophe.
WORD_TOKEN = r"[^\r\n\t,|()<> ']+"
# N-gram tokens: the same delimiters plus full stop and colon.
NGRAM_TOKEN = r"[^\r\n\t,|()<> '.:]+"
# A stored count: optional sign, then ASCII digits only, nothing else.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def word_tokens(text: Column) -> Column:
    """Array of the word tokens of ``text``, in order and not yet lower-cased."""
    return F.regexp_extract_all(text, F.lit(WORD_TOKEN), 0)


def ngram_tokens(text: Column) -> Column:
    """Array of the n-gram tokens of ``text``, in order and not yet lower-cased."""
    return F.regexp_extract_all(text, F.lit(NGRAM_TOKEN), 0)


def lower_each(tokens: Column) -> Column:
    """Lower-case every token of an array on its own."""
    return F.transform(tokens, lambda t: F.lower(t))


def ngrams(tokens: Column, n: int) -> Column:
    """Array of the runs of ``n`` consecutive tokens, each joined by one space.

    A token array of length k gives max(k - n + 1, 0) n-grams.  Lower-casing
    the joined string equals joining lower-cased tokens, because the joining
    space is neither cased nor case-ignorable and so never changes the
    context of a final sigma.
    """
    if n < 1:
        raise ValueError(f"n-gram length must be at least 1, got {n}")
    if n == 1:
        return tokens
    count = F.size(tokens) - (n - 1)
    runs = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(tokens, i, n), " "))
    # sequence(1, 0) counts down, so short token arrays need the guard
    return F.when(count >= 1, runs).otherwise(F.array().cast("array<string>"))


def label(title: Column, item_id: Column) -> Column:
    """``title[id]``, the report label of a titled document."""
    return F.concat(title, F.lit("["), item_id, F.lit("]"))


def is_strict_integer(text: Column) -> Column:
    """True when ``text`` is a signed decimal integer inside the 64-bit range."""
    return strict_long(text).isNotNull()


def strict_long(text: Column) -> Column:
    """The 64-bit value of a strict integer, NULL for anything else.

    Spark's cast would accept surrounding blanks, so the pattern guards it;
    ``try_cast`` turns values outside the signed 64-bit range into NULL.
    """
    return F.when(text.rlike(STRICT_INTEGER), text.try_cast("bigint"))
