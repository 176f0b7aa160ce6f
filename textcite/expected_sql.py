"""DuckDB statements that state what the named queries return.

Each constant is a complete statement over the dataset's tables registered
as views under their own names (``corpus_lines``, ``citation_lines``, ...).
The tests run them next to the Spark queries and compare the rows, so the
statements spell out every rule the operators implement: hidden files,
copied rows, CR and byte-order-mark handling, the two tokenizers and the
tie-breaking of rankings.

DuckDB lower-cases a capital sigma always to the medial form and the dotted
capital I to a plain i; the word expressions below correct both so that the
statements agree with Unicode's full lower-case mapping used by Spark.
"""

from __future__ import annotations


def _lines(table: str, name: str) -> str:
    """CTEs ending in ``name(path, byte_offset, line)``: the visible lines of ``table``."""
    return f"""{name}_raw AS (
  SELECT DISTINCT path, byte_offset, line FROM {table}
  WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')
), {name}_body AS (
  SELECT path, byte_offset,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM {name}_raw
), {name}_parts AS (
  SELECT path, byte_offset AS row_offset,
         unnest(string_split(line, chr(13))) AS piece,
         generate_subscripts(string_split(line, chr(13)), 1) AS i
  FROM {name}_body
), {name}_placed AS (
  SELECT path,
         row_offset + coalesce(sum(strlen(piece) + 1) OVER (
             PARTITION BY path, row_offset ORDER BY i
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS byte_offset,
         piece
  FROM {name}_parts
), {name} AS (
  SELECT path, byte_offset,
         CASE WHEN byte_offset = 0 AND starts_with(piece, chr(65279)) THEN substr(piece, 2) ELSE piece END AS line
  FROM {name}_placed
)"""


def _kv(table: str, name: str) -> str:
    """CTEs ending in ``name(path, byte_offset, line, key, value, has_tab)``."""
    return _lines(table, f"{name}_lines") + f""", {name} AS (
  SELECT path, byte_offset, line,
         CASE WHEN strpos(line, chr(9)) > 0 THEN left(line, strpos(line, chr(9)) - 1) ELSE line END AS key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value,
         strpos(line, chr(9)) > 0 AS has_tab
  FROM {name}_lines
)"""


# Lower-casing of one token, with the final-sigma and dotted-I corrections.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r".:\x{00B7}\x{2019}\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}"


def _lower(expr: str) -> str:
    return (
        f"regexp_replace(lower(replace({expr}, 'İ', 'i' || chr(775))), "
        f"'([{_CASED}][{_IGNORABLE}]*)σ([{_IGNORABLE}]*)([^{_CASED}{_IGNORABLE}]|$)', '\\1ς\\2\\3', 'g')"
    )


# Word and n-gram token patterns, in DuckDB literal form.
_WORD = r"'[^\r\n\t,|()<> '']+'"
_NGRAM = r"'[^\r\n\t,|()<> ''.:]+'"

_CITATIONS = _kv("citation_lines", "cit")
_TITLES = _kv("title_lines", "tit")
_COUNTS = _kv("count_lines", "cnt")
_PAPERS = _kv("paper_lines", "pap")
_CORPUS = _lines("corpus_lines", "cor")

_CITATION_COUNTS = f"""{_CITATIONS}, cc AS (
  SELECT value AS id, count(*) AS freq FROM cit GROUP BY value
)"""

_WORD_ROWS = f"""{_CORPUS}, toks AS (
  SELECT path, byte_offset, unnest(regexp_extract_all(line, {_WORD})) AS w,
         generate_subscripts(regexp_extract_all(line, {_WORD}), 1) AS position
  FROM cor
), wrd AS (
  SELECT path, byte_offset, position, {_lower('w')} AS word FROM toks
), wc AS (
  SELECT word, count(*) AS freq FROM wrd GROUP BY word
)"""

_VALID_COUNTS = f"""{_COUNTS}, parsed AS (
  SELECT path, byte_offset, key AS item,
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS freq
  FROM cnt
), sm AS (
  SELECT item, sum(freq)::BIGINT AS freq FROM parsed WHERE freq IS NOT NULL GROUP BY item
)"""


def _ngram_rows(n: int) -> str:
    joined = " || ' ' || ".join(f"t[i + {k}]" for k in range(n))
    return f"""{_PAPERS}, ptok AS (
  SELECT path, byte_offset, [{_lower('w')} FOR w IN regexp_extract_all(value, {_NGRAM})] AS t FROM pap
), grams AS (
  SELECT path, byte_offset,
         unnest([{joined} FOR i IN range(1, len(t) - {n - 2})]) AS ngram,
         generate_subscripts([{joined} FOR i IN range(1, len(t) - {n - 2})], 1) AS position
  FROM ptok
)"""


CITATION_COUNT_SQL = f"WITH {_CITATION_COUNTS} SELECT id, freq FROM cc"

TOP_CITED_SQL = f"WITH {_CITATION_COUNTS} SELECT id, freq FROM cc ORDER BY freq DESC, id LIMIT 10"

TOP_CITED_TITLES_SQL = f"""WITH {_CITATION_COUNTS}, {_TITLES},
top AS (SELECT id, freq FROM cc ORDER BY freq DESC, id LIMIT 10)
SELECT tit.key || '[' || top.id || ']' AS label, top.freq FROM tit JOIN top ON tit.value = top.id"""

OUT_DEGREE_SQL = f"WITH {_CITATIONS} SELECT key AS id, count(*) AS refs FROM cit GROUP BY key"

IN_DEGREE_HISTOGRAM_SQL = f"WITH {_CITATION_COUNTS} SELECT freq AS in_degree, count(*) AS ids FROM cc GROUP BY freq"

SELF_CITATIONS_SQL = f"""WITH {_CITATIONS}
SELECT key AS id, count(*) AS lines FROM cit WHERE has_tab AND key = value AND key <> '' GROUP BY key"""

DUPLICATE_CITATIONS_SQL = f"""WITH {_CITATIONS}
SELECT key AS citing, value AS cited, count(*) AS lines FROM cit WHERE has_tab
GROUP BY key, value HAVING count(*) >= 2"""

DANGLING_CITATIONS_SQL = f"""WITH {_CITATION_COUNTS}, {_TITLES}
SELECT id, freq FROM cc WHERE id NOT IN (SELECT value FROM tit)"""

UNCITED_TITLES_SQL = f"""WITH {_CITATION_COUNTS}, {_TITLES}
SELECT DISTINCT value AS id, key AS title FROM tit WHERE value NOT IN (SELECT id FROM cc)"""

CANONICAL_CITATION_COUNT_SQL = f"""WITH {_CITATIONS}, trimmed AS (
  SELECT trim(value, ' ') AS t FROM cit WHERE has_tab
)
SELECT CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END AS id, count(*) AS freq
FROM trimmed WHERE regexp_full_match(t, '[0-9]+') GROUP BY 1"""

COUNT_RECONCILIATION_SQL = f"""WITH {_CITATION_COUNTS}, {_VALID_COUNTS}
SELECT coalesce(sm.item, cc.id) AS id, sm.freq AS stored, cc.freq AS computed
FROM sm FULL OUTER JOIN cc ON sm.item = cc.id
WHERE sm.freq IS DISTINCT FROM cc.freq"""

JOIN_TITLES_SQL = f"""WITH {_TITLES}, {_COUNTS}
SELECT tit.key || '[' || tit.value || ']' AS label, cnt.value AS freq FROM tit JOIN cnt ON tit.value = cnt.key"""

PAIR_JOIN_SQL = f"""WITH {_TITLES}, {_COUNTS}, tagged AS (
  SELECT value AS id, key AS t, NULL AS c FROM tit
  UNION ALL
  SELECT key AS id, NULL AS t, value AS c FROM cnt
), g AS (
  SELECT id, count(*) AS n, max(t) AS title, max(c) AS cnt FROM tagged GROUP BY id
)
SELECT CASE WHEN title IS NULL THEN '' ELSE title || '[' || id || ']' END AS label,
       coalesce(cnt, '') AS value
FROM g WHERE n = 2"""

CONFLICTING_TITLES_SQL = f"""WITH {_TITLES}
SELECT value AS id, list_sort(list(DISTINCT key)) AS titles FROM tit WHERE has_tab
GROUP BY value HAVING count(DISTINCT key) >= 2"""

TITLES_BY_LENGTH_SQL = f"""WITH {_TITLES}, d AS (SELECT DISTINCT key AS title FROM tit)
SELECT title, row_number() OVER (ORDER BY length(title), title) AS pos FROM d"""

VALIDATE_COUNTS_SQL = f"""WITH {_VALID_COUNTS}
SELECT path, byte_offset, item, freq, freq IS NOT NULL AS valid FROM parsed"""

SUM_BY_KEY_SQL = f"WITH {_VALID_COUNTS} SELECT item, freq FROM sm"

TOP_N_SQL = f"""WITH {_VALID_COUNTS}
SELECT item, freq FROM parsed WHERE freq IS NOT NULL ORDER BY freq DESC, item LIMIT 10"""

TOP_N_SUMMED_SQL = f"WITH {_VALID_COUNTS} SELECT item, freq FROM sm ORDER BY freq DESC, item LIMIT 10"

MALFORMED_KV_LINES_SQL = f"""WITH {_lines("citation_lines", "a")}, {_lines("title_lines", "b")},
{_lines("count_lines", "c")}, allx AS (
  SELECT 'citation_lines' AS source, * FROM a
  UNION ALL SELECT 'title_lines', * FROM b
  UNION ALL SELECT 'count_lines', * FROM c
), tagged AS (
  SELECT source, path, byte_offset, line,
         CASE WHEN line = '' THEN 'empty'
              WHEN strlen(line) - strlen(replace(line, chr(9), '')) = 0 THEN 'no_tab'
              WHEN strlen(line) - strlen(replace(line, chr(9), '')) >= 2 THEN 'extra_tab' END AS problem
  FROM allx
)
SELECT * FROM tagged WHERE problem IS NOT NULL"""

READ_LINES_SQL = f"WITH {_CORPUS} SELECT path, byte_offset, line FROM cor"

READ_KV_SQL = f"WITH {_CITATIONS} SELECT path, byte_offset, key, value FROM cit"

LATE_FILES_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, modified_at) AS r FROM input_files
), first AS (SELECT * FROM ranked WHERE r = 1)
SELECT path, kind, modified_at, arrived_at,
       ((epoch_us(arrived_at) - epoch_us(modified_at)) // 1000000)::BIGINT AS delay_seconds
FROM first WHERE epoch_us(arrived_at) - epoch_us(modified_at) > 86400000000"""

WORD_TOKENS_SQL = f"WITH {_WORD_ROWS} SELECT path, byte_offset, position::INTEGER AS position, word FROM wrd"

WORD_COUNT_SQL = f"WITH {_WORD_ROWS} SELECT word, freq FROM wc"

WORD_STATS_SQL = f"""WITH {_WORD_ROWS}
SELECT coalesce(sum(freq), 0)::BIGINT AS total_words, count(*) AS unique_words FROM wc"""

TOP_WORDS_SQL = f"WITH {_WORD_ROWS} SELECT word, freq FROM wc ORDER BY freq DESC, word LIMIT 10"

WORD_COUNT_BY_FILE_SQL = f"WITH {_WORD_ROWS} SELECT path, word, count(*) AS freq FROM wrd GROUP BY path, word"

TOP_WORDS_PER_FILE_SQL = f"""WITH {_WORD_ROWS}, pw AS (
  SELECT path, word, count(*) AS freq FROM wrd GROUP BY path, word
), ranked AS (
  SELECT path, row_number() OVER (PARTITION BY path ORDER BY freq DESC, word) AS rank, word, freq FROM pw
)
SELECT path, rank::INTEGER AS rank, word, freq FROM ranked WHERE rank <= 10"""

WORD_STATS_BY_FILE_SQL = f"""WITH {_WORD_ROWS}, pl AS (
  SELECT path, count(*) AS lines FROM cor GROUP BY path
), pw AS (
  SELECT path, count(*) AS total_words, count(DISTINCT word) AS unique_words FROM wrd GROUP BY path
)
SELECT pl.path, pl.lines, coalesce(pw.total_words, 0) AS total_words, coalesce(pw.unique_words, 0) AS unique_words
FROM pl LEFT JOIN pw USING (path)"""

APPROX_TOP_WORDS_SQL = f"""WITH {_WORD_ROWS}
SELECT word, freq AS est_freq FROM wc WHERE freq >= 0.001 * (SELECT sum(freq) FROM wc)"""

TRIGRAM_TOKENS_SQL = f"""WITH {_ngram_rows(3)}
SELECT path, byte_offset, position::INTEGER AS position, ngram AS trigram FROM grams"""

TRIGRAM_COUNT_SQL = f"WITH {_ngram_rows(3)} SELECT ngram AS trigram, count(*) AS freq FROM grams GROUP BY ngram"

TOP_TRIGRAMS_SQL = f"""WITH {_ngram_rows(3)}, tc AS (SELECT ngram AS trigram, count(*) AS freq FROM grams GROUP BY ngram)
SELECT trigram, freq FROM tc ORDER BY freq DESC, trigram LIMIT 10"""

BIGRAM_COUNT_SQL = f"WITH {_ngram_rows(2)} SELECT ngram, count(*) AS freq FROM grams GROUP BY ngram"

NEXT_WORD_SQL = f"""WITH {_ngram_rows(3)}, tc AS (
  SELECT ngram, count(*) AS freq FROM grams GROUP BY ngram
), split AS (
  SELECT regexp_extract(ngram, '^([^ ]+ [^ ]+) ', 1) AS context, regexp_extract(ngram, ' ([^ ]+)$', 1) AS next_word, freq
  FROM tc
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY context ORDER BY freq DESC, next_word) AS r,
         sum(freq) OVER (PARTITION BY context) AS total
  FROM split
)
SELECT context, next_word, freq, total::BIGINT AS total FROM ranked WHERE r = 1"""

APPROX_TOP_TRIGRAMS_SQL = f"""WITH {_ngram_rows(3)}, tc AS (SELECT ngram AS trigram, count(*) AS freq FROM grams GROUP BY ngram)
SELECT trigram, freq AS est_freq FROM tc WHERE freq >= 0.0005 * (SELECT sum(freq) FROM tc)"""

_PAPER_WORDS = f"""{_PAPERS}, ptoks AS (
  SELECT key, unnest(regexp_extract_all(value, {_WORD})) AS w FROM pap
), pw AS (
  SELECT key, {_lower('w')} AS word FROM ptoks
)"""

DOCUMENT_FREQUENCY_SQL = f"WITH {_PAPER_WORDS} SELECT word, count(DISTINCT key) AS docs FROM pw GROUP BY word"

TFIDF_TOP_TERMS_SQL = f"""WITH {_PAPER_WORDS}, tf AS (
  SELECT key, word, count(*) AS tf FROM pw GROUP BY key, word
), df AS (
  SELECT word, count(*) AS df FROM tf GROUP BY word
), n AS (SELECT count(DISTINCT key) AS n FROM tf
), scored AS (
  SELECT key AS paper_id, word, tf * ln((SELECT n FROM n)::DOUBLE / df) AS score FROM tf JOIN df USING (word)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY score DESC, word) AS rank FROM scored
)
SELECT paper_id, rank::INTEGER AS rank, word, score FROM ranked WHERE rank <= 5"""

WINDOWED_CITATION_COUNTS_SQL = f"""WITH {_lines("citation_lines", "cl")}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, modified_at) AS r
  FROM input_files WHERE kind = 'citations'
), first AS (
  SELECT path, modified_at, arrived_at FROM ranked WHERE r = 1
), marked AS (
  SELECT a.path, a.modified_at,
         (SELECT max(b.modified_at) FROM first b WHERE b.arrived_at < a.arrived_at) AS mark
  FROM first a
), on_time AS (
  SELECT path, modified_at FROM marked
  WHERE mark IS NULL OR epoch_us(modified_at) >= epoch_us(mark) - 86400000000
)
SELECT CAST(on_time.modified_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lines
FROM cl JOIN on_time USING (path) GROUP BY 1"""

KV_ROUNDTRIP_SQL = f"WITH {_COUNTS} SELECT key, value FROM cnt"

MOST_CITED_TITLES_REPORT_SQL = f"""WITH {_CITATION_COUNTS}, {_TITLES},
top AS (SELECT id, freq FROM cc ORDER BY freq DESC, id LIMIT 10), tagged AS (
  SELECT value AS id, key AS t, NULL AS c FROM tit
  UNION ALL
  SELECT id, NULL AS t, CAST(freq AS VARCHAR) AS c FROM top
), g AS (
  SELECT id, count(*) AS n, max(t) AS title, max(c) AS cnt FROM tagged GROUP BY id
)
SELECT CASE WHEN title IS NULL THEN '' ELSE title || '[' || id || ']' END AS label,
       coalesce(cnt, '') AS value
FROM g WHERE n = 2"""

CITATION_COMPONENTS_SQL = f"""WITH RECURSIVE {_CITATIONS}, e AS (
  SELECT DISTINCT key AS a, value AS b FROM cit WHERE has_tab AND key <> '' AND value <> '' AND key <> value
), u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT DISTINCT a AS id FROM u),
walk(id, comp) USING KEY (id) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT u.b AS id, min(w.comp) AS comp
  FROM walk w JOIN u ON u.a = w.id JOIN recurring.walk cur ON cur.id = u.b
  GROUP BY u.b
  HAVING min(w.comp) < min(cur.comp)
)
SELECT id, comp AS component FROM walk"""

WORD_COLLOCATIONS_SQL = f"""WITH {_ngram_rows(2)}, b AS (
  SELECT split_part(ngram, ' ', 1) AS first, split_part(ngram, ' ', 2) AS second, count(*) AS freq
  FROM grams GROUP BY ALL
)
SELECT first, second, freq,
       freq::DOUBLE * (SELECT sum(freq) FROM b) / (sum(freq) OVER (PARTITION BY first) * sum(freq) OVER (PARTITION BY second)) AS lift
FROM b"""

SEARCH_ABSTRACTS_SQL = f"""WITH {_PAPER_WORDS}, tf AS (
  SELECT key, word, count(*) AS tf FROM pw GROUP BY key, word
), df AS (
  SELECT word, count(*) AS df FROM tf GROUP BY word
), scored AS (
  SELECT key AS paper_id, sum(tf * ln((SELECT count(DISTINCT key) FROM tf)::DOUBLE / df)) AS score
  FROM tf JOIN df USING (word) WHERE word IN ('kaiferica', 'teiven') GROUP BY key
)
SELECT row_number() OVER (ORDER BY score DESC, paper_id)::INTEGER AS rank, paper_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""

INDEXED_SEARCH_SQL = f"""WITH {_PAPER_WORDS}, tf AS (
  SELECT key, word, count(*) AS tf FROM pw GROUP BY key, word
), df AS (
  SELECT word, count(*) AS df FROM tf GROUP BY word
), sought(search, word) AS (
  VALUES ('Kaiferica teiven', 'kaiferica'), ('Kaiferica teiven', 'teiven'), ('the most Краволь', 'the'),
         ('the most Краволь', 'most'), ('the most Краволь', 'краволь'), ('caféra', 'caféra')
), scored AS (
  SELECT search, key AS paper_id, sum(tf * ln((SELECT count(DISTINCT key) FROM tf)::DOUBLE / df)) AS score
  FROM tf JOIN df USING (word) JOIN sought USING (word) GROUP BY ALL
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, paper_id)::INTEGER AS rank, paper_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""

RISING_PAPERS_SQL = f"""WITH {_CITATIONS}, listed AS (
  SELECT path, date_trunc('month', arg_min(modified_at, (arrived_at, modified_at)))::DATE AS month FROM input_files GROUP BY path
), m AS (
  SELECT month, value AS id, count(*) AS cites FROM cit JOIN listed USING (path) WHERE value <> '' GROUP BY ALL
), g AS (
  SELECT m.month, m.id, m.cites, m.cites - coalesce(p.cites, 0) AS gain
  FROM m LEFT JOIN m AS p ON p.id = m.id AND p.month = m.month - INTERVAL 1 MONTH
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY gain DESC, id)::INTEGER AS rank, id, cites, gain
FROM g WHERE gain > 0 QUALIFY rank <= 10"""


_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, path, byte_offset, line FROM {table}"
    for kind, table in (
        ("corpus", "corpus_lines"), ("papers", "paper_lines"), ("citations", "citation_lines"),
        ("titles", "title_lines"), ("counts", "count_lines"),
    )
)

INPUT_AUDIT_SQL = f"""WITH stored AS (
  SELECT kind, path, byte_offset, max(strlen(line)) + 1 AS size, count(*) AS n FROM ({_ALL_LINES})
  GROUP BY ALL
), placed AS (
  SELECT *, coalesce(lag(byte_offset + size) OVER (PARTITION BY kind, path ORDER BY byte_offset), 0) AS before FROM stored
), found AS (
  SELECT kind, path, count(*) AS lines, sum(n) - count(*) AS repeats, sum(size) AS bytes,
         count(*) FILTER (byte_offset <> before) AS gaps
  FROM placed GROUP BY ALL
), wanted AS (
  SELECT DISTINCT kind, path, true AS listed FROM input_files
  WHERE kind IN ('corpus', 'papers', 'citations', 'titles', 'counts')
)
SELECT kind, path, coalesce(listed, false) AS listed, coalesce(lines, 0)::BIGINT, coalesce(repeats, 0)::BIGINT,
       coalesce(bytes, 0)::BIGINT, coalesce(gaps, 0)::BIGINT, coalesce(listed AND lines > 0 AND gaps = 0, false)
FROM found FULL JOIN wanted USING (kind, path)
WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')"""

PAPER_CATALOGUE_SQL = f"""WITH {_TITLES}, {_CITATIONS}, {_kv("paper_lines", "pap")}, parts AS (
  SELECT value AS id, key AS title, 0 AS abstracts, 0 AS words, 0 AS refs, 0 AS cited_by FROM tit WHERE has_tab
  UNION ALL SELECT key, NULL, 1, len(regexp_extract_all(value, {_WORD})), 0, 0 FROM pap WHERE has_tab
  UNION ALL SELECT key, NULL, 0, 0, 1, 0 FROM cit WHERE has_tab
  UNION ALL SELECT value, NULL, 0, 0, 0, 1 FROM cit WHERE has_tab
)
SELECT id, coalesce(list_sort(list(DISTINCT title) FILTER (title IS NOT NULL)), []) AS titles,
       sum(abstracts)::BIGINT, sum(words)::BIGINT, sum(refs)::BIGINT, sum(cited_by)::BIGINT
FROM parts WHERE id <> '' GROUP BY id"""

CITATION_EDGES_SQL = f"""WITH {_CITATIONS}, listed AS (
  SELECT path, arg_min(modified_at, (arrived_at, modified_at)) AS written FROM input_files GROUP BY path
), edges AS (
  SELECT path, trim(key, ' ') AS a, trim(value, ' ') AS b FROM cit
  WHERE has_tab AND regexp_full_match(trim(key, ' '), '[0-9]+') AND regexp_full_match(trim(value, ' '), '[0-9]+')
)
SELECT coalesce(nullif(ltrim(a, '0'), ''), '0') AS citing, coalesce(nullif(ltrim(b, '0'), ''), '0') AS cited,
       count(*) AS lines, min(written) AS first_written
FROM edges LEFT JOIN listed USING (path) GROUP BY 1, 2"""
