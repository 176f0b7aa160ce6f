"""The input-file listing: first listings, late arrivals, per-day line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcite.operators.ranking import running_max_before
from textcite.operators.words import top_per_group

DAY_MICROS = 24 * 3600 * 1_000_000


def first_listings(files: DataFrame) -> DataFrame:
    """One row per path: its earliest listing (smallest arrival, then write time).

    A grouped minimum over (arrival, write time, kind) rather than a window, so
    a path listed very many times is reduced before the shuffle.
    """
    first = files.groupBy("path").agg(F.min(F.struct("arrived_at", "modified_at", "kind")).alias("_f"))
    return first.select("path", "_f.kind", "_f.modified_at", "_f.arrived_at")


def delay_micros() -> F.Column:
    return F.unix_micros("arrived_at") - F.unix_micros("modified_at")


def late_files(files: DataFrame, max_delay_micros: int = DAY_MICROS) -> DataFrame:
    """Files that arrived more than ``max_delay_micros`` after they were written.

    Columns: ``path``, ``kind``, ``modified_at``, ``arrived_at`` and
    ``delay_seconds`` (whole seconds, rounded down).
    """
    first = first_listings(files)
    late = first.where(delay_micros() > F.lit(max_delay_micros))
    return late.select(
        "path", "kind", "modified_at", "arrived_at", F.floor(delay_micros() / 1_000_000).cast("long").alias("delay_seconds")
    )


def late_by_watermark(files: DataFrame, kind: str, allowed_micros: int = DAY_MICROS) -> DataFrame:
    """First listings of ``kind`` files with a ``late`` flag from an arrival-order watermark.

    Files arrive in ``arrived_at`` order.  The watermark a file meets is the
    largest ``modified_at`` among files of the kind that arrived strictly
    earlier; the file is late when it was written more than
    ``allowed_micros`` before that.  The running maximum runs over the file
    listing (one row per file), never over the lines, and without a global
    single-task window.
    """
    first = first_listings(files).where(F.col("kind") == kind).select(
        "path", "modified_at", "arrived_at",
        F.unix_micros("arrived_at").alias("_arr"), F.unix_micros("modified_at").alias("_mod"),
    )
    with_mark = running_max_before(first, "_arr", "_mod", "_mark")
    late = F.coalesce(F.col("_mod") < F.col("_mark") - F.lit(allowed_micros), F.lit(False))
    return with_mark.select("path", "modified_at", "arrived_at", late.alias("late"))


def lines_per_write_day(lines: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """Counted lines per UTC day of their file's write time, late files left out.

    Lines are first counted per file (partial aggregation keeps this to one
    row per file and task), so only per-file totals meet the file listing.
    """
    per_file = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    on_time = late_by_watermark(files, kind).where(~F.col("late"))
    # the UTC calendar day, whatever the session time zone
    day = F.date_from_unix_date(F.floor(F.unix_micros("modified_at") / DAY_MICROS).cast("int"))
    dated = per_file.join(on_time, "path").select(day.alias("day"), "n")
    return dated.groupBy("day").agg(F.sum("n").cast("long").alias("lines"))


def monthly_citations(citations: DataFrame, files: DataFrame) -> DataFrame:
    """Citations of each id in each UTC month: ``month``, ``id``, ``cites``.

    ``citations`` holds ``path`` and the cited ``value`` of each line, whose month is
    that of its file's first listing; empty ids and unlisted files don't count.
    Lines are counted per file and id before they meet the listing, and an id
    has one row a month after that.
    """
    per_file = citations.where("value <> ''").groupBy("path", F.col("value").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("modified_at") / DAY_MICROS).cast("int"))
    months = first_listings(files).select("path", F.trunc(day, "month").alias("month"))
    return per_file.join(months, "path").groupBy("month", "id").agg(F.sum("n").alias("cites"))


def rising_ids(citations: DataFrame, files: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ids whose citations grew most from one UTC month to the next: month, rank, id, cites, gain."""
    monthly = monthly_citations(citations, files)
    earlier = Window.partitionBy("id").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    before = F.when(follows, F.lag("cites").over(earlier)).otherwise(0)
    gains = monthly.withColumn("gain", F.col("cites") - before).where("gain > 0")
    return top_per_group(gains, "month", "id", "gain", n).select("month", "rank", "id", "cites", "gain")
