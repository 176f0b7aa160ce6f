"""Named queries over a dataset folder of line tables.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.  They are
thin: the work lives in ``textcite.operators`` and ``textcite.sources``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcite.functions.tokens import label
from textcite.operators import audit, bursts, citations, counts, files, graph, phrases, ranking, sketches, titles, words
from textcite.plans import edge_table, search_index
from textcite.session import work_folder
from textcite.sources import tables as T
from textcite.sources.lines import dealt, dealt_kv, kv_pieces, once, text_rows
from textcite.sources.tables import kv_of, lines_of, read_table

TOP = 10


# ---------------------------------------------------------------- citations


def citation_count(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree of every cited id over the citation lines."""
    return citations.citation_count(kv_of(spark, folder, T.CITATIONS, ("value",)))


def top_cited(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most cited ids, ties to the smaller id."""
    return ranking.top_n(citation_count(spark, folder), "id", "freq", TOP)


def top_cited_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of the 10 most cited ids, labelled ``title[id]``, with their counts.

    The title lines meet the ten ids in a broadcast join (ten rows, bounded by
    the ranking) before their copies are removed, so the title table is never
    shuffled whole.
    """
    top = top_cited(spark, folder).withColumnRenamed("id", "value")
    pieces = kv_pieces(read_table(spark, folder, T.TITLES))
    matched = once(pieces.join(F.broadcast(top), "value").select("path", "byte_offset", "key", "value", "freq"))
    return matched.select(label(F.col("key"), F.col("value")).alias("label"), "freq")


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Number of citation lines made by each citing id."""
    return citations.out_degree(kv_of(spark, folder, T.CITATIONS, ("key",)))


def in_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many cited ids have each in-degree."""
    return citations.in_degree_histogram(citation_count(spark, folder))


def self_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that cite themselves, with the number of such lines."""
    own = "has_tab AND key = value AND key <> ''"
    return citations.self_citations(kv_of(spark, folder, T.CITATIONS, ("key", "value", "has_tab"), own))


def duplicate_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Citation edges listed on more than one line."""
    return citations.duplicate_citations(dealt_kv(read_table(spark, folder, T.CITATIONS), where="has_tab"))


def dangling_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Cited ids without any title line, with their in-degree."""
    titled = kv_of(spark, folder, T.TITLES, ("value",)).select(F.col("value").alias("id"))
    return citations.dangling_citations(citation_count(spark, folder), titled)


def uncited_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titled papers that no citation line cites."""
    return citations.uncited_titles(_title_rows(spark, folder), citation_count(spark, folder))


def canonical_citation_count(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree per numeric id after folding padded and spaced forms."""
    return citations.canonical_citation_count(kv_of(spark, folder, T.CITATIONS, ("value", "has_tab"), "has_tab"))


def count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose stored citation count differs from the recomputed in-degree."""
    return citations.count_reconciliation(sum_by_key(spark, folder), citation_count(spark, folder))


def approx_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of the in-degree."""
    return sketches.quantiles(citation_count(spark, folder), "freq", out="in_degree")


def _edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cite another paper, copies still present, those of an edge together."""
    edge = "has_tab AND key <> '' AND value <> '' AND key <> value"
    raw = read_table(spark, folder, T.CITATIONS)
    return dealt(kv_pieces(raw).where(edge).select("key", "value", "has_tab"), raw.count(), "key", "value")


def citation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85) of every id of the citation graph."""
    return graph.pagerank(graph.citation_edges(_edge_lines(spark, folder)))


def citation_pagerank_within(spark: SparkSession, folder: str, error: float = 0.000001) -> DataFrame:
    """PageRank of every id, each within the relative ``error`` of its exact rank."""
    return graph.pagerank(graph.citation_edges(_edge_lines(spark, folder)), error=error)


def citation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected component (smallest member id) of every id, ignoring edge direction."""
    return graph.connected_components(graph.citation_edges(_edge_lines(spark, folder)))


def citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct citation edges with their number of lines and first date, as written by the edge job."""
    out = work_folder(spark, "edges")
    edge_table.write_edges(read_table(spark, folder, T.CITATIONS), read_table(spark, folder, T.INPUT_FILES), out, f"{out}-rejected")
    return spark.read.parquet(out)


def windowed_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Citation lines per day their file was written, files arriving too late left out."""
    return files.lines_per_write_day(
        lines_of(spark, folder, T.CITATIONS), read_table(spark, folder, T.INPUT_FILES), "citations"
    )


def rising_papers(spark: SparkSession, folder: str) -> DataFrame:
    """For each month the 10 papers whose citations grew most over the month before."""
    lines = dealt_kv(read_table(spark, folder, T.CITATIONS), ("value",))
    return files.rising_ids(lines, read_table(spark, folder, T.INPUT_FILES), TOP)


def citation_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a paper was cited far more than usual."""
    lines = dealt_kv(read_table(spark, folder, T.CITATIONS), ("value",))
    return bursts.citation_bursts(files.monthly_citations(lines, read_table(spark, folder, T.INPUT_FILES)))


# ---------------------------------------------------------------- titles and counts


def _title_rows(spark: SparkSession, folder: str) -> DataFrame:
    return titles.titles_of(kv_of(spark, folder, T.TITLES, ("key", "value")))


def _count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return titles.counts_of(kv_of(spark, folder, T.COUNTS, ("key", "value")))


def join_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of titles to stored counts, labelled ``title[id]``."""
    return titles.join_titles(_title_rows(spark, folder), _count_rows(spark, folder))


def pair_join(spark: SparkSession, folder: str) -> DataFrame:
    """The two-line title join rule over title and count lines."""
    return titles.pair_join(_title_rows(spark, folder), _count_rows(spark, folder))


def conflicting_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Ids carrying more than one distinct title (title lines with a tab only)."""
    with_tab = kv_of(spark, folder, T.TITLES, ("key", "value"), "has_tab")
    return titles.conflicting_titles(titles.titles_of(with_tab))


def titles_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles, shortest first, with their positions."""
    return titles.titles_by_length(kv_of(spark, folder, T.TITLES, ("key",)).select(F.col("key").alias("title")))


def validate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every count line strictly parsed, with a validity flag.

    Invalid lines also go, unchanged, to a new ``quarantine`` folder below the checkpoint folder.
    """
    parsed = counts.parse_counts(kv_of(spark, folder, T.COUNTS, ("line", "key", "value")), keep_line=True)
    counts.quarantine_invalid(parsed, work_folder(spark, "quarantine"))
    return parsed.drop("line")


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the valid counts of each item of the count snapshot."""
    return ranking.sum_by_key(counts.valid_counts(kv_of(spark, folder, T.COUNTS, ("key", "value"))), "item", "freq")


def top_n(spark: SparkSession, folder: str, n: int = TOP) -> DataFrame:
    """The n rows with the largest valid count, items not summed."""
    ranking.check_n(n)
    return ranking.top_n(counts.valid_counts(kv_of(spark, folder, T.COUNTS, ("key", "value"))), "item", "freq", n)


def top_n_summed(spark: SparkSession, folder: str, n: int = TOP) -> DataFrame:
    """The n items with the largest summed valid counts."""
    ranking.check_n(n)
    return ranking.top_n(sum_by_key(spark, folder), "item", "freq", n)


def malformed_kv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the citation, title and count files that are not ``key TAB value``."""
    sources = {name: lines_of(spark, folder, name) for name in (T.CITATIONS, T.TITLES, T.COUNTS)}
    return counts.malformed_lines(sources)


# ---------------------------------------------------------------- lines


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus lines as a directory line reader returns them."""
    return lines_of(spark, folder, T.CORPUS)


def read_kv(spark: SparkSession, folder: str) -> DataFrame:
    """The citation lines split at the first tab into key and value."""
    return kv_of(spark, folder, T.CITATIONS, ("key", "value"))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Input files that arrived more than a day after they were written."""
    return files.late_files(read_table(spark, folder, T.INPUT_FILES))


# ---------------------------------------------------------------- words


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return lines_of(spark, folder, T.CORPUS)


def _corpus_text(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows for counting words: CR is a word delimiter, so rows need no line split."""
    return text_rows(read_table(spark, folder, T.CORPUS))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of the corpus."""
    return words.word_occurrences(_corpus(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased word of the corpus."""
    return words.word_count(_corpus_text(spark, folder))


def word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total and distinct word counts of the corpus."""
    return words.word_stats(word_count(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most frequent words of the corpus."""
    return ranking.top_n(word_count(spark, folder), "word", "freq", TOP)


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word within each corpus file."""
    return words.word_count_by_file(_corpus_text(spark, folder))


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most frequent words of each corpus file."""
    return words.top_words_per_file(_corpus_text(spark, folder), TOP)


def word_stats_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, word occurrences and distinct words of each corpus file."""
    return words.word_stats_by_file(_corpus_text(spark, folder))


def approx_unique_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words of the corpus."""
    return sketches.approx_distinct(words.words(_corpus_text(spark, folder)), "word", "unique_words_estimate")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words making up at least 0.1% of all word occurrences, with their counts."""
    return sketches.heavy_hitters_bounded(words.words(_corpus_text(spark, folder)), "word", 0.001)


# ---------------------------------------------------------------- abstracts


def _papers(spark: SparkSession, folder: str) -> DataFrame:
    return kv_of(spark, folder, T.PAPERS, ("key", "value"))


def _abstracts(spark: SparkSession, folder: str) -> DataFrame:
    return kv_of(spark, folder, T.PAPERS, ("value",))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of papers whose abstract holds each word."""
    return words.document_frequency(_papers(spark, folder))


def tfidf_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest TF-IDF words of each paper's abstract."""
    return words.tfidf_top_terms(_papers(spark, folder), 5)


def frequent_phrases(spark: SparkSession, folder: str, min_freq: int = phrases.DEFAULT_MIN_FREQ) -> DataFrame:
    """Phrases of two or more words that recur in abstracts, of any length."""
    return phrases.frequent_phrases(_abstracts(spark, folder), min_freq)


def search_abstracts(spark: SparkSession, folder: str, text: str = "Kaiferica teiven") -> DataFrame:
    """The 10 papers whose abstracts match the words of ``text`` best."""
    return words.search(_papers(spark, folder), text, TOP)


SEARCHES = ("Kaiferica teiven", "the most Краволь", "caféra")


def indexed_search(spark: SparkSession, folder: str, texts: tuple[str, ...] = SEARCHES) -> DataFrame:
    """The 10 papers whose abstracts match each of ``texts`` best, from an index built for them."""
    index = work_folder(spark, "search-index")
    search_index.build_index(_papers(spark, folder), index)
    return search_index.search_index(spark, index, list(texts), TOP)


# ---------------------------------------------------------------- inputs

LINE_TABLES = {"corpus": T.CORPUS, "papers": T.PAPERS, "citations": T.CITATIONS, "titles": T.TITLES, "counts": T.COUNTS}


def input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each input file was listed, delivered and whole, over all five line tables."""
    tables = {kind: read_table(spark, folder, name) for kind, name in LINE_TABLES.items()}
    return audit.audit_files(tables, read_table(spark, folder, T.INPUT_FILES))
