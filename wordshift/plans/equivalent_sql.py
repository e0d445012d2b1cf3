"""DuckDB SQL stating what several jobs return, used to test the Spark plans.

Each constant is a complete query over views named after the input tables
(``article_texts``, ``stoplist_lines``, ``count_export_lines``, ``report_csv_lines``,
``revision_log``, ``wiki_pages``, ``page_fetches``). The SQL tokenizes with its own
patterns (RE2 has no lookarounds), so it is an independent statement of the rules.
"""

# Whitespace of str.split(), the 31 punctuation characters, and Numeric_Type digits.
_WS = r"\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_TOKEN = f"[^{_WS}]+"
_PUNCT = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_SPACES = " " * 31
_DIGIT = (r"[\p{Nd}\x{b2}\x{b3}\x{b9}\x{1369}-\x{1371}\x{19da}\x{2070}\x{2074}-\x{2079}\x{2080}-\x{2089}"
          r"\x{2460}-\x{2468}\x{2474}-\x{247c}\x{2488}-\x{2490}\x{24ea}\x{24f5}-\x{24fd}\x{24ff}"
          r"\x{2776}-\x{277e}\x{2780}-\x{2788}\x{278a}-\x{2792}\x{10a40}-\x{10a43}\x{10e60}-\x{10e68}"
          r"\x{11052}-\x{1105a}\x{1f100}-\x{1f10a}]")



def _lower(expr: str) -> str:
    """Unicode default lowercasing: capital I with dot above becomes i plus a combining
    dot, and a capital sigma ending a word after a letter becomes the final sigma."""
    return (f"lower(regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), "
            f"'(\\p{{L}})Σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g'))")


_BASE = "regexp_extract(path, '[^/]*$')"
_FIELDS = f"string_split(regexp_replace({_BASE}, '\\.txt$', ''), '_')"
_YEAR = f"CASE WHEN len({_FIELDS}) >= 3 THEN {_FIELDS}[-3] END"

_LINES = f"""
lines AS (
  SELECT path, year, CAST(line_no AS INTEGER) AS line_no, line FROM (
    SELECT path, {_YEAR} AS year, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM article_texts)
  WHERE regexp_matches(line, '[^{_WS}]'))"""

_STOP = f"""
stop AS (
  SELECT coalesce(list(DISTINCT w), []) AS ws FROM (
    SELECT unnest(regexp_extract_all(line, '{_TOKEN}')) AS w FROM stoplist_lines WHERE list_name = 'default'))"""

_PHRASES = f"""
phrases AS (
  SELECT coalesce(list(DISTINCT p), []) AS ps FROM (
    SELECT {_lower(f"regexp_replace(line, '^[{_WS}]+|[{_WS}]+$', '', 'g')")} AS p
    FROM stoplist_lines WHERE list_name = 'default') WHERE p <> '')"""


def _alpha_words(extra_markup: str, affix: bool) -> str:
    rule = "regexp_full_match(w, '[a-z]{3,}') AND NOT list_contains(stop.ws, w) " \
           f"AND NOT list_contains(['div', 'href', 'html', 'id', 'li', 'mw', 'span'{extra_markup}], w)"
    if affix:
        rule += " AND NOT (starts_with(w, 'wiki') OR starts_with(w, 'cat') OR ends_with(w, 'list'))"
    return (f"list_filter(regexp_extract_all(translate({_lower('line')}, '{_PUNCT}', '{_SPACES}'), '{_TOKEN}'), "
            f"lambda w: {rule})")


_NGRAM_TOKENS = _alpha_words("", False)
_PAIRS_TOKENS = _alpha_words(", 'cite', 'hlist', 'ref', 'template'", True)
_BIGRAM_SLOTS = (f"list_transform(list_transform(regexp_extract_all(line, '{_TOKEN}'), "
                 f"lambda w: {_lower(f"translate(w, '{_PUNCT}', '')")}), lambda c: CASE WHEN c = '' OR "
                 f"list_contains(phrases.ps, c) OR regexp_matches(c, '{_DIGIT}') THEN NULL ELSE c END)")
_LW = _lower("w")
_CASED_TOKENS = (f"list_filter(list_transform(regexp_extract_all(line, '{_TOKEN}'), lambda w: trim(w, '{_PUNCT}')), "
                 f"lambda w: length({_LW}) BETWEEN 2 AND 25 AND NOT list_contains(phrases.ps, {_LW}) "
                 f"AND NOT regexp_matches({_LW}, '{_DIGIT}') "
                 f"AND NOT regexp_matches({_LW}, '^www\\.|\\.(com|org|edu)') "
                 f"AND NOT regexp_matches({_LW}, '[\\\\{{}}\\[\\]=+\\-*/<>|^~]') "
                 f"AND length(regexp_replace({_LW}, '[^a-z]', '', 'g')) >= greatest(2, length({_LW}) // 2))")

ARTICLE_YEAR = f"SELECT path, {_BASE} AS base_name, {_YEAR} AS year FROM article_texts"

ARTICLE_LINES = f"WITH {_LINES} SELECT path, year, line_no, line FROM lines"

STOPLIST_TOKENS = f"""
SELECT DISTINCT list_name, unnest(regexp_extract_all(line, '{_TOKEN}')) AS word FROM stoplist_lines"""

STOPLIST_PHRASES = f"""
SELECT DISTINCT list_name, p AS phrase FROM (
  SELECT list_name, {_lower(f"regexp_replace(line, '^[{_WS}]+|[{_WS}]+$', '', 'g')")} AS p FROM stoplist_lines)
WHERE p <> ''"""

NGRAM_TOKENS = f"WITH {_LINES}, {_STOP} SELECT path, line_no, {_NGRAM_TOKENS} AS tokens FROM lines, stop"
PAIRS_TOKENS = f"WITH {_LINES}, {_STOP} SELECT path, line_no, {_PAIRS_TOKENS} AS tokens FROM lines, stop"
BIGRAM_TOKENS = f"WITH {_LINES}, {_PHRASES} SELECT path, line_no, {_BIGRAM_SLOTS} AS tokens FROM lines, phrases"
CASED_TOKENS = f"WITH {_LINES}, {_PHRASES} SELECT path, line_no, {_CASED_TOKENS} AS tokens FROM lines, phrases"

_PAIR_COUNTS = f"""
{_LINES}, {_STOP},
toks AS (SELECT year, {_PAIRS_TOKENS} AS t FROM lines, stop WHERE year IS NOT NULL),
anchors AS (SELECT year, t, unnest(range(1, len(t) + 1)) AS i FROM toks WHERE len(t) >= 2),
pairs AS (
  SELECT year, t[i] AS word_1, t[j] AS word_2
  FROM anchors, LATERAL (SELECT unnest(range(i + 1, len(t) + 1)) AS j)
  WHERE t[i] <> t[j]),
counts AS (SELECT year, word_1, word_2, count(*)::BIGINT AS count FROM pairs GROUP BY ALL)"""

YEARLY_PAIR_COUNTS = f"WITH {_PAIR_COUNTS} SELECT * FROM counts"

YEARLY_TOP_PAIRS = f"""
WITH {_PAIR_COUNTS}
SELECT year, CAST(rank AS INTEGER) AS rank, word_1, word_2, count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, word_1, word_2) AS rank FROM counts)
WHERE rank <= 10"""

TRUE_PAIR_TOTALS = f"""
WITH {_PAIR_COUNTS},
totals AS (SELECT word_1, word_2, sum(count)::BIGINT AS total FROM counts GROUP BY ALL)
SELECT CAST(rank AS INTEGER) AS rank, word_1, word_2, word_1 || ' + ' || word_2 AS pair, total FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, word_1, word_2) AS rank FROM totals)
WHERE rank <= 30"""

CORPUS_YEARS = f"""
WITH {_LINES}, {_STOP}
SELECT DISTINCT year FROM lines, stop
WHERE year IS NOT NULL AND len(list_distinct({_PAIRS_TOKENS})) >= 2"""

_NGRAM_LINES = f"""
{_LINES}, {_STOP},
sub AS (SELECT year, unnest(string_split(line, chr(13))) AS line FROM lines WHERE year IS NOT NULL),
toks AS (SELECT year, {_NGRAM_TOKENS} AS t FROM sub, stop)"""

YEARLY_NGRAM_COUNTS = f"""
WITH {_NGRAM_LINES},
grams AS (SELECT year, t, unnest(range(1, len(t) - 1)) AS i FROM toks WHERE len(t) >= 3)
SELECT year, t[i] AS word_0, t[i + 1] AS word_1, t[i + 2] AS word_2, count(*)::BIGINT AS count
FROM grams GROUP BY ALL"""

YEARLY_TOP_NGRAMS = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, word_0, word_1, word_2, count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, word_0, word_1, word_2) AS rank
  FROM ({YEARLY_NGRAM_COUNTS}))
WHERE rank <= 10"""

YEARLY_TOP_WORDS = f"""
WITH {_NGRAM_LINES},
counts AS (SELECT year, unnest(t) AS word FROM toks),
agg AS (SELECT year, word, count(*)::BIGINT AS count FROM counts GROUP BY ALL)
SELECT year, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, word) AS rank FROM agg)
WHERE rank <= 10"""

BIGRAM_COUNT_EXPORT = f"""
WITH {_LINES}, {_PHRASES},
slots AS (SELECT {_BIGRAM_SLOTS} AS t FROM lines, phrases),
adj AS (SELECT t, unnest(range(1, len(t))) AS i FROM slots WHERE len(t) >= 2),
keyed AS (SELECT t[i] || ',' || t[i + 1] AS key, count(*)::BIGINT AS count FROM adj
          WHERE t[i] IS NOT NULL AND t[i + 1] IS NOT NULL GROUP BY ALL)
SELECT key, count, row_number() OVER (ORDER BY key)::BIGINT AS position FROM keyed"""

_CASED_PAIRS = f"""
{_LINES}, {_PHRASES},
toks AS (SELECT {_CASED_TOKENS} AS t FROM lines, phrases),
anchors AS (SELECT t, unnest(range(1, len(t) + 1)) AS i FROM toks WHERE len(t) >= 2),
pairs AS (SELECT t[i] AS word_1, t[j] AS word_2 FROM anchors, LATERAL (SELECT unnest(range(i + 1, len(t) + 1)) AS j)),
counts AS (SELECT word_1, word_2, count(*)::BIGINT AS count FROM pairs GROUP BY ALL)"""

CASED_PAIR_COUNTS = f"WITH {_CASED_PAIRS} SELECT * FROM counts"

CASED_PAIR_EXPORT = f"""
WITH {_CASED_PAIRS},
keyed AS (SELECT word_1 || ',' || word_2 AS key, sum(count)::BIGINT AS count FROM counts GROUP BY ALL)
SELECT key, count, row_number() OVER (ORDER BY count, key)::BIGINT AS position FROM keyed"""

_LENIENT = f"""
parsed AS (
  SELECT run_id, part_file, line_no, regexp_extract(run_id, '^[^_]*_([^_]*)', 1) AS kind,
         string_split(regexp_replace(line, '^[{_WS}]+|[{_WS}]+$', '', 'g'), chr(9)) AS f
  FROM count_export_lines),
lenient AS (
  SELECT run_id, part_file, line_no, kind, f[1] AS key,
         CAST(regexp_extract(f[2], '^[{_WS}]*([+-]?[0-9]+)[{_WS}]*$', 1) AS BIGINT) AS count
  FROM parsed WHERE len(f) = 2 AND regexp_full_match(f[2], '[{_WS}]*[+-]?[0-9]+[{_WS}]*'))"""

COUNT_LINES_LENIENT = f"WITH {_LENIENT} SELECT * FROM lenient"

COUNT_RUN_CHECKS = f"""
WITH {_LENIENT},
flags AS (
  SELECT p.run_id, p.part_file, p.line_no, len(p.f) <> 2 AS bad_field,
         len(p.f) = 2 AND l.line_no IS NULL AS bad_count, l.line_no IS NOT NULL AS kept
  FROM parsed p LEFT JOIN lenient l USING (run_id, part_file, line_no))
SELECT run_id, sum(bad_field::INT) = 0 AS ok, sum(kept::INT)::BIGINT AS kept,
       sum(bad_count::INT)::BIGINT AS bad_count, sum(bad_field::INT)::BIGINT AS bad_field,
       min(CASE WHEN bad_field THEN part_file || ':' || CAST(line_no AS VARCHAR) END
           ORDER BY part_file, line_no) FILTER (WHERE bad_field) AS first_bad
FROM flags GROUP BY run_id"""

COUNT_TOTALS = f"WITH {_LENIENT} SELECT kind, key, sum(count)::BIGINT AS total FROM lenient GROUP BY ALL"

COUNT_TOTALS_BY_COUNT = f"""
SELECT kind, key, total, row_number() OVER (PARTITION BY kind ORDER BY total, key)::BIGINT AS position
FROM ({COUNT_TOTALS})"""

COUNT_TOTALS_BY_KEY = f"""
SELECT kind, key, total, row_number() OVER (PARTITION BY kind ORDER BY key)::BIGINT AS position
FROM ({COUNT_TOTALS})"""

_REPORT_ROWS = r"""
report AS (
  SELECT file_name, line_no, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS report_dir,
         split_part(regexp_extract(regexp_extract(file_name, '[^/]*$'), '_([^_]*)$', 1), '.', 1) AS year,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),(.*)$',
                        ['a', 'b', 'c', 'd']) AS f
  FROM report_csv_lines WHERE ends_with(file_name, '.csv') AND line_no > 1 AND line <> ''),
report_rows AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no, report_dir, year,
         CASE WHEN starts_with(f.b, '"') THEN replace(f.b[2:-2], '""', '"') ELSE f.b END AS word_1,
         CASE WHEN starts_with(f.c, '"') THEN replace(f.c[2:-2], '""', '"') ELSE f.c END AS word_2,
         TRY_CAST(f.d AS BIGINT) AS count
  FROM report)"""

REPORT_ROWS = f"WITH {_REPORT_ROWS} SELECT * FROM report_rows"

PAIR_TOTALS = f"""
WITH {_REPORT_ROWS}
SELECT report_dir, word_1 || ' + ' || word_2 AS pair, sum(count)::BIGINT AS total FROM report_rows GROUP BY ALL"""

PAIR_HEATMAP_DATA = f"""
SELECT report_dir, CAST(rank AS INTEGER) AS rank, pair, total FROM (
  SELECT *, row_number() OVER (PARTITION BY report_dir ORDER BY total DESC, pair) AS rank FROM ({PAIR_TOTALS}))
WHERE rank <= 30"""

_GRID = f"""
{_REPORT_ROWS},
sums AS (SELECT report_dir, year, word_1 || ' + ' || word_2 AS pair, sum(count)::BIGINT AS count
         FROM report_rows GROUP BY ALL),
years AS (SELECT DISTINCT report_dir, year FROM report_rows)"""

TREND_MATRIX = f"""
WITH {_GRID}, labels AS (SELECT DISTINCT report_dir, pair FROM sums)
SELECT y.report_dir, y.year, l.pair, coalesce(s.count, 0)::BIGINT AS count
FROM years y JOIN labels l USING (report_dir) LEFT JOIN sums s USING (report_dir, year, pair)"""

PAIR_TREND_DATA = f"""
WITH {_GRID},
totals AS (SELECT report_dir, pair, sum(count) AS total FROM sums GROUP BY ALL),
top AS (SELECT report_dir, pair FROM (
  SELECT *, row_number() OVER (PARTITION BY report_dir ORDER BY total DESC, pair) AS r FROM totals) WHERE r <= 2)
SELECT y.report_dir, y.year, t.pair, coalesce(s.count, 0)::BIGINT AS count
FROM years y JOIN top t USING (report_dir) LEFT JOIN sums s USING (report_dir, year, pair)"""

_MANIFEST = """
windows AS (
  SELECT DISTINCT page_id, rev_id, ts,
         floor(epoch(ts - TIMESTAMP '2010-01-01') / (30 * 86400))::BIGINT AS k
  FROM revision_log WHERE ts >= TIMESTAMP '2010-01-01'),
manifest AS (
  SELECT page_id, TIMESTAMP '2010-01-01' + to_days(CAST(30 * k AS INTEGER)) AS window_start,
         arg_min(rev_id, (ts, rev_id)) AS rev_id, min(ts) AS ts
  FROM windows WHERE TIMESTAMP '2010-01-01' + to_days(CAST(30 * k AS INTEGER)) < TIMESTAMP '2027-01-01'
  GROUP BY page_id, k)"""

REVISION_MANIFEST = f"WITH {_MANIFEST} SELECT page_id, window_start, rev_id, ts FROM manifest"

REVISION_ACTIVITY_BY_WINDOW = """
WITH once AS (SELECT DISTINCT ON (rev_id) * FROM revision_log),
w AS (SELECT *, floor(epoch(ts - TIMESTAMP '2010-01-01') / (30 * 86400))::BIGINT AS k FROM once
      WHERE ts >= TIMESTAMP '2010-01-01')
SELECT page_id, TIMESTAMP '2010-01-01' + to_days(CAST(30 * k AS INTEGER)) AS window_start,
       count(*)::BIGINT AS revisions, count(DISTINCT editor)::BIGINT AS editors,
       sum(minor::INT)::BIGINT AS minor_edits, min(ts) AS first_ts, max(ts) AS last_ts
FROM w WHERE TIMESTAMP '2010-01-01' + to_days(CAST(30 * k AS INTEGER)) < TIMESTAMP '2027-01-01'
GROUP BY page_id, k"""

PAGE_REVISION_SUMMARY = f"""
WITH {_MANIFEST},
per_page AS (SELECT page_id, count(DISTINCT rev_id)::BIGINT AS revisions, min(ts) AS first_ts, max(ts) AS last_ts
             FROM revision_log GROUP BY page_id),
sampled AS (SELECT page_id, count(*)::BIGINT AS n FROM manifest GROUP BY page_id)
SELECT p.page_id, w.title, p.revisions, p.first_ts, p.last_ts, coalesce(s.n, 0)::BIGINT AS sampled_windows
FROM per_page p LEFT JOIN wiki_pages w USING (page_id) LEFT JOIN sampled s USING (page_id)"""

FETCH_WORKLIST = f"""
WITH {_MANIFEST}
SELECT m.page_id, m.rev_id,
       'https://lexipedia.example.org/w/index.php?title=' || replace(w.title, ' ', '_') || '&oldid=' ||
       CAST(m.rev_id AS VARCHAR) AS url,
       'raw/page-' || CAST(m.rev_id AS VARCHAR) || '.html' AS file_name
FROM manifest m LEFT JOIN wiki_pages w USING (page_id)"""

MISSING_FETCHES = f"""
WITH work AS ({FETCH_WORKLIST}),
f AS (SELECT rev_id, count(*)::BIGINT AS attempts, bool_or(status = 200 AND html IS NOT NULL) AS ok,
             arg_max(status, (fetched_at, fetch_id)) AS last_status
      FROM page_fetches GROUP BY rev_id)
SELECT w.rev_id, w.url, w.file_name, coalesce(f.attempts, 0)::BIGINT AS attempts, f.last_status
FROM work w LEFT JOIN f USING (rev_id) WHERE NOT coalesce(f.ok, false)"""

LATEST_SUCCESSFUL_FETCH = """
WITH ok AS (SELECT * FROM page_fetches WHERE status = 200 AND html IS NOT NULL),
best AS (SELECT rev_id, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM ok GROUP BY rev_id),
attempts AS (SELECT rev_id, count(*)::BIGINT AS attempts FROM page_fetches GROUP BY rev_id)
SELECT b.rev_id, b.fetch_id, f.page_id, f.fetched_at, a.attempts
FROM best b JOIN page_fetches f USING (fetch_id) JOIN attempts a ON a.rev_id = b.rev_id"""

REVISION_LOG_INGEST = """
WITH d AS (SELECT DISTINCT * FROM revision_log),
n AS (SELECT rev_id FROM d GROUP BY rev_id HAVING count(*) = 1)
SELECT d.*, year(d.ts)::INTEGER AS year FROM d JOIN n USING (rev_id)"""

LATEST_SNAPSHOTS = f"""
SELECT {_BASE} AS base_name, max(path) AS path, count(*)::BIGINT AS copies FROM article_texts GROUP BY 1"""

ARTICLE_NAME_CHECKS = f"""
WITH f AS (SELECT path, {_FIELDS} AS f FROM article_texts),
p AS (SELECT path,
        CASE WHEN len(f) >= 4 AND f[1] = 'article' THEN array_to_string(f[2:len(f) - 3], '_') END AS title,
        CASE WHEN len(f) >= 4 AND f[1] = 'article' THEN f[-3] END AS year,
        CASE WHEN len(f) >= 4 AND f[1] = 'article' THEN f[-2] END AS month,
        CASE WHEN len(f) >= 4 AND f[1] = 'article' THEN f[-1] END AS day FROM f),
d AS (SELECT *, CASE WHEN regexp_full_match(year, '[0-9]{{4}}') AND regexp_full_match(month, '[1-9]|1[0-2]')
                      AND regexp_full_match(day, '[0-9]{{1,2}}')
                 THEN try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE END AS edit_date FROM p)
SELECT path, title, year, month, day, edit_date,
       CASE WHEN edit_date IS NOT NULL THEN NULL WHEN title IS NULL THEN 'unparsed'
            WHEN month = '0' THEN 'month_zero' ELSE 'bad_date' END AS reason
FROM d"""

DUPLICATE_TEXTS = """
WITH f AS (SELECT path, text FROM article_texts WHERE length(text) > 0),
g AS (SELECT text, min(path) AS first_path, count(*)::BIGINT AS copies FROM f GROUP BY text HAVING count(*) > 1)
SELECT f.path, g.first_path, g.copies FROM f JOIN g USING (text)"""

YEARLY_CORPUS_STATS = f"""
WITH {_LINES}, {_STOP},
files AS (SELECT {_YEAR} AS year, count(*)::BIGINT AS files FROM article_texts GROUP BY 1),
toks AS (SELECT year, {_NGRAM_TOKENS} AS t FROM lines, stop WHERE year IS NOT NULL),
per_year AS (SELECT year, count(*)::BIGINT AS lines, sum(len(t))::BIGINT AS tokens FROM toks GROUP BY year),
words AS (SELECT DISTINCT year, unnest(t) AS word FROM toks),
dw AS (SELECT year, count(*)::BIGINT AS distinct_words FROM words GROUP BY year),
first AS (SELECT word, min(year) AS year FROM words WHERE regexp_full_match(year, '[0-9]{{4}}') GROUP BY word),
new AS (SELECT year, count(*)::BIGINT AS n FROM first GROUP BY year)
SELECT f.year, f.files, coalesce(p.lines, 0)::BIGINT AS lines, coalesce(p.tokens, 0)::BIGINT AS tokens,
       coalesce(dw.distinct_words, 0)::BIGINT AS distinct_words,
       CASE WHEN regexp_full_match(f.year, '[0-9]{{4}}') THEN coalesce(new.n, 0) END::BIGINT AS new_words
FROM files f LEFT JOIN per_year p USING (year) LEFT JOIN dw USING (year) LEFT JOIN new USING (year)
WHERE f.year IS NOT NULL"""


EMERGING_WORDS = f"""
WITH {_LINES}, {_STOP},
toks AS (SELECT year, {_NGRAM_TOKENS} AS t FROM lines, stop WHERE regexp_full_match(year, '[0-9]{{4}}')),
c AS (SELECT year, unnest(t) AS word FROM toks),
counts AS (SELECT year, word, count(*)::BIGINT AS count FROM c GROUP BY ALL),
n AS (SELECT year, sum(count) AS n FROM counts GROUP BY year),
cur AS (SELECT c.*, n.n, lpad(CAST(CAST(c.year AS INTEGER) - 1 AS VARCHAR), 4, '0') AS prev_year
        FROM counts c JOIN n USING (year)),
scored AS (
  SELECT cur.year, cur.word, cur.count, coalesce(p.count, 0)::BIGINT AS prev_count,
         cur.count / cur.n - coalesce(p.count, 0) / pn.n AS rise
  FROM cur JOIN n pn ON pn.year = cur.prev_year AND pn.n > 0
  LEFT JOIN counts p ON p.year = cur.prev_year AND p.word = cur.word)
SELECT year, CAST(rank AS INTEGER) AS rank, word, count, prev_count, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY rise DESC, word) AS rank FROM scored)
WHERE rank <= 10"""

PAIR_ASSOCIATION_BY_YEAR = f"""
WITH {_PAIR_COUNTS},
n AS (SELECT year, sum(count) AS n FROM counts GROUP BY year),
r AS (SELECT year, word_1, sum(count) AS r FROM counts GROUP BY ALL),
c AS (SELECT year, word_2, sum(count) AS c FROM counts GROUP BY ALL),
scored AS (
  SELECT p.year, p.word_1, p.word_2, p.count,
         ln(CAST(p.count AS DOUBLE) * n.n / (CAST(r.r AS DOUBLE) * c.c)) AS pmi
  FROM counts p JOIN n USING (year) JOIN r USING (year, word_1) JOIN c USING (year, word_2)
  WHERE p.count >= 5)
SELECT year, CAST(rank AS INTEGER) AS rank, word_1, word_2, count, pmi FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY pmi DESC, count DESC, word_1, word_2) AS rank
  FROM scored)
WHERE rank <= 10"""

_DATED = f"""
dated AS (SELECT path, title, edit_date FROM ({ARTICLE_NAME_CHECKS}) WHERE edit_date IS NOT NULL),
chain AS (SELECT *, lag(path) OVER (PARTITION BY title ORDER BY edit_date, path) AS prev_path FROM dated)"""

SNAPSHOT_LINE_CHANGES = f"""
WITH {_LINES}, {_DATED},
l AS (SELECT DISTINCT path, line FROM lines WHERE path IN (SELECT path FROM dated)),
size AS (SELECT path, count(*) AS n FROM l GROUP BY path),
kept AS (SELECT ch.path, count(*) AS k FROM chain ch JOIN l a ON a.path = ch.path
         JOIN l b ON b.path = ch.prev_path AND b.line = a.line GROUP BY ch.path)
SELECT ch.path, ch.title, ch.edit_date, ch.prev_path,
       (coalesce(s.n, 0) - coalesce(k.k, 0))::BIGINT AS added,
       (coalesce(ps.n, 0) - coalesce(k.k, 0))::BIGINT AS removed, coalesce(k.k, 0)::BIGINT AS kept
FROM chain ch LEFT JOIN size s ON s.path = ch.path LEFT JOIN size ps ON ps.path = ch.prev_path
LEFT JOIN kept k ON k.path = ch.path"""

YEARLY_TOP_PAIRS_BY_PAGE = f"""
WITH {_LINES}, {_STOP},
titled AS (SELECT l.*, n.title FROM lines l JOIN ({ARTICLE_NAME_CHECKS}) n USING (path)
           WHERE n.title IS NOT NULL AND l.year IS NOT NULL),
toks AS (SELECT title, year, {_PAIRS_TOKENS} AS t FROM titled, stop),
anchors AS (SELECT title, year, t, unnest(range(1, len(t) + 1)) AS i FROM toks WHERE len(t) >= 2),
pairs AS (SELECT title, year, t[i] AS word_1, t[j] AS word_2
          FROM anchors, LATERAL (SELECT unnest(range(i + 1, len(t) + 1)) AS j) WHERE t[i] <> t[j]),
counts AS (SELECT title, year, word_1, word_2, count(*)::BIGINT AS count FROM pairs GROUP BY ALL)
SELECT title, year, CAST(rank AS INTEGER) AS rank, word_1, word_2, count FROM (
  SELECT *, row_number() OVER (PARTITION BY title, year ORDER BY count DESC, word_1, word_2) AS rank FROM counts)
WHERE rank <= 10"""

# Query name -> SQL, for the jobs stated here.
BY_QUERY = {
    "article_year": ARTICLE_YEAR,
    "article_lines": ARTICLE_LINES,
    "stoplist_tokens": STOPLIST_TOKENS,
    "stoplist_phrases": STOPLIST_PHRASES,
    "ngram_tokens": NGRAM_TOKENS,
    "pairs_tokens": PAIRS_TOKENS,
    "bigram_tokens": BIGRAM_TOKENS,
    "cased_tokens": CASED_TOKENS,
    "yearly_pair_counts": YEARLY_PAIR_COUNTS,
    "yearly_top_pairs": YEARLY_TOP_PAIRS,
    "true_pair_totals": TRUE_PAIR_TOTALS,
    "corpus_years": CORPUS_YEARS,
    "yearly_ngram_counts": YEARLY_NGRAM_COUNTS,
    "yearly_top_ngrams": YEARLY_TOP_NGRAMS,
    "yearly_top_words": YEARLY_TOP_WORDS,
    "bigram_count_export": BIGRAM_COUNT_EXPORT,
    "cased_pair_counts": CASED_PAIR_COUNTS,
    "cased_pair_export": CASED_PAIR_EXPORT,
    "count_lines_lenient": COUNT_LINES_LENIENT,
    "count_run_checks": COUNT_RUN_CHECKS,
    "count_totals": COUNT_TOTALS,
    "count_totals_by_count": COUNT_TOTALS_BY_COUNT,
    "count_totals_by_key": COUNT_TOTALS_BY_KEY,
    "count_totals_upsert": COUNT_TOTALS,
    "report_rows": REPORT_ROWS,
    "pair_totals": PAIR_TOTALS,
    "pair_heatmap_data": PAIR_HEATMAP_DATA,
    "pair_trend_data": PAIR_TREND_DATA,
    "trend_matrix": TREND_MATRIX,
    "revision_manifest": REVISION_MANIFEST,
    "revision_activity_by_window": REVISION_ACTIVITY_BY_WINDOW,
    "page_revision_summary": PAGE_REVISION_SUMMARY,
    "fetch_worklist": FETCH_WORKLIST,
    "missing_fetches": MISSING_FETCHES,
    "latest_successful_fetch": LATEST_SUCCESSFUL_FETCH,
    "revision_log_ingest": REVISION_LOG_INGEST,
    "latest_snapshots": LATEST_SNAPSHOTS,
    "article_name_checks": ARTICLE_NAME_CHECKS,
    "duplicate_texts": DUPLICATE_TEXTS,
    "yearly_corpus_stats": YEARLY_CORPUS_STATS,
    "emerging_words": EMERGING_WORDS,
    "pair_association_by_year": PAIR_ASSOCIATION_BY_YEAR,
    "snapshot_line_changes": SNAPSHOT_LINE_CHANGES,
    "yearly_top_pairs_by_page": YEARLY_TOP_PAIRS_BY_PAGE,
    "approx_top_pairs_by_year": YEARLY_TOP_PAIRS.replace("word_1, word_2, count FROM (", "word_1, word_2, count AS est_count FROM (", 1),
}
