"""Reference SQL for the article dump jobs, written for DuckDB over the landed tables.

Each constant states what one job returns, as plainly as SQL can, so that tests can
compare the Spark job with an independent engine over the same Parquet tables.
``{terms}`` marks the term list's ``set_name``.
"""

# Distinct landed lines and the valid ones parsed into title and text.
_ARTICLES = """
WITH lines AS (SELECT DISTINCT line_id, dump_file, line_no, written_at, arrived_at, value FROM dump_lines),
parsed AS (SELECT *, instr(value, '</title><text>') AS p FROM lines),
articles AS (
  SELECT line_id, dump_file, line_no, written_at, arrived_at,
         substring(value, 15, p - 15) AS title,
         substring(value, p + 14, length(value) - p - 29) AS text
  FROM parsed WHERE p >= 15 AND length(value) >= p + 29)
"""

_TERMS = """,
terms AS (SELECT DISTINCT term FROM term_sets WHERE set_name = '{terms}' AND term IS NOT NULL),
pairs AS (SELECT t.term, a.line_id, a.title, a.dump_file
          FROM articles a JOIN terms t ON list_contains(string_split(a.text, ' '), t.term))
"""

_TOKENS = """,
postings AS (SELECT DISTINCT u.token, a.line_id
             FROM articles a, unnest(string_split(a.text, ' ')) AS u(token) WHERE u.token <> '')
"""

TEXT_LINES = """
SELECT dump_file, line_no, value FROM (SELECT DISTINCT line_id, dump_file, line_no, value FROM dump_lines)
"""

DUMP_QUARANTINE = """
WITH lines AS (SELECT DISTINCT line_id, dump_file, line_no, value FROM dump_lines),
parsed AS (SELECT *, instr(value, '</title><text>') AS p FROM lines)
SELECT line_id, dump_file, line_no, value,
       CASE WHEN p = 0 THEN 'no_delimiter' WHEN p < 15 THEN 'delimiter_too_early' ELSE 'too_short' END AS reason
FROM parsed WHERE NOT (p >= 15 AND length(value) >= p + 29)
"""

ARTICLE_LOAD = _ARTICLES + "SELECT * FROM articles"

MENTIONS_THE = _ARTICLES + """
SELECT line_id, title, coalesce(list_contains(string_split(text, ' '), 'The'), false) AS mentioned FROM articles
"""

DOC_COUNT_THE = _ARTICLES + """
SELECT count_if(list_contains(string_split(text, ' '), 'The'))::BIGINT AS n_docs FROM articles
"""

TERM_ARTICLE_PAIRS = _ARTICLES + _TERMS + """
SELECT t.term, a.line_id, a.title FROM articles a, terms t
"""

TERM_MENTIONS = _ARTICLES + _TERMS + "SELECT term, line_id, title FROM pairs"

TERM_POINTS = _ARTICLES + _TERMS + "SELECT term, 1 AS point FROM pairs"

RANK_BY_SUM = _ARTICLES + _TERMS + """
SELECT term, count(*)::BIGINT AS n_docs FROM pairs GROUP BY term ORDER BY n_docs DESC, term
"""

RANK_DENSE = _ARTICLES + _TERMS + """
SELECT t.term, count(p.line_id)::BIGINT AS n_docs FROM terms t LEFT JOIN pairs p ON p.term = t.term
GROUP BY t.term ORDER BY n_docs DESC, t.term
"""

RANK_ZERO_FILL = _ARTICLES + """,
terms AS (SELECT DISTINCT term FROM term_sets WHERE term IS NOT NULL AND term <> ''),
pairs AS (SELECT t.term, a.line_id FROM articles a JOIN terms t ON list_contains(string_split(a.text, ' '), t.term))
SELECT t.term, count(p.line_id)::BIGINT AS n_docs FROM terms t LEFT JOIN pairs p ON p.term = t.term
GROUP BY t.term ORDER BY n_docs DESC, t.term
"""

RANK_PER_FILE = _ARTICLES + _TERMS + """,
counts AS (SELECT dump_file, term, count(*)::BIGINT AS n_docs FROM pairs GROUP BY dump_file, term)
SELECT dump_file, term, n_docs,
       CAST(row_number() OVER (PARTITION BY dump_file ORDER BY n_docs DESC, term) AS INTEGER) AS rank
FROM counts
"""

COOCCURRENCE = _ARTICLES + _TERMS + """
SELECT a.term AS term_a, b.term AS term_b, count(*)::BIGINT AS n_docs
FROM pairs a JOIN pairs b ON a.line_id = b.line_id AND a.term < b.term GROUP BY a.term, b.term
"""

SEARCH_ANY = _ARTICLES + _TERMS + """
SELECT line_id, any_value(title) AS title, CAST(count(*) AS INTEGER) AS n_terms FROM pairs GROUP BY line_id
"""

SEARCH_ALL = _ARTICLES + _TERMS + """
SELECT line_id, any_value(title) AS title FROM pairs GROUP BY line_id
HAVING count(*) = (SELECT count(*) FROM terms)
"""

TOKEN_STATS = _ARTICLES + """
SELECT line_id, CAST(length(text) AS INTEGER) AS n_chars,
       CAST(len(list_filter(string_split(text, ' '), lambda x: x <> '')) AS INTEGER) AS n_tokens,
       CAST(len(list_distinct(list_filter(string_split(text, ' '), lambda x: x <> ''))) AS INTEGER) AS n_distinct_tokens
FROM articles
"""

TOKEN_POSTINGS = _ARTICLES + _TOKENS + "SELECT token, line_id FROM postings"

TOKEN_POSTINGS_BY_FILE = _ARTICLES + """,
file_postings AS (SELECT DISTINCT a.dump_file, u.token, a.line_id
                  FROM articles a, unnest(string_split(a.text, ' ')) AS u(token) WHERE u.token <> '')
SELECT dump_file, token, line_id FROM file_postings
"""

TOKEN_DOC_FREQUENCY = _ARTICLES + _TOKENS + """
SELECT token, count(*)::BIGINT AS n_docs FROM postings GROUP BY token
"""

TOP_TOKENS = _ARTICLES + _TOKENS + """,
freq AS (SELECT token, count(*)::BIGINT AS n_docs FROM postings GROUP BY token)
SELECT token, n_docs, CAST(row_number() OVER (ORDER BY n_docs DESC, token) AS INTEGER) AS rank
FROM freq ORDER BY n_docs DESC, token LIMIT 100
"""

DUMP_FILE_AUDIT = """
WITH per_line AS (
  SELECT dump_file, line_id, count(*) AS copies, any_value(value) AS value,
         max(arrived_at) AS arrived_at, bool_or(arrived_at > written_at + INTERVAL 1 HOUR) AS late
  FROM dump_lines GROUP BY dump_file, line_id),
v AS (SELECT *, instr(value, '</title><text>') AS p FROM per_line)
SELECT dump_file, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_lines,
       count_if(p >= 15 AND length(value) >= p + 29)::BIGINT AS n_valid,
       count_if(NOT (p >= 15 AND length(value) >= p + 29))::BIGINT AS n_invalid,
       count_if(late)::BIGINT AS n_late, max(arrived_at) AS last_arrived_at
FROM v GROUP BY dump_file
"""

DUPLICATE_ARTICLES = _ARTICLES + """
SELECT min(line_id) AS first_line_id, title, count(*)::BIGINT AS n_copies, list(line_id ORDER BY line_id) AS line_ids
FROM articles GROUP BY title, text HAVING count(*) >= 2
"""

TITLE_REPEATS = _ARTICLES + """
SELECT title, count(*)::BIGINT AS n_lines, count(DISTINCT text)::BIGINT AS n_texts
FROM articles GROUP BY title HAVING count(*) >= 2
"""

WINDOWED_COUNTS = _ARTICLES + _TERMS + """,
hourly AS (SELECT p.term, time_bucket(INTERVAL 1 HOUR, a.written_at) AS window_start, p.line_id
           FROM pairs p JOIN articles a USING (line_id))
SELECT term, window_start, count(*)::BIGINT AS n_docs FROM hourly GROUP BY term, window_start
"""

DUPLICATE_ARTICLE_MEMBERS = _ARTICLES + """,
groups AS (SELECT title, text, min(line_id) AS first_line_id, count(*)::BIGINT AS n_copies
           FROM articles GROUP BY title, text HAVING count(*) >= 2)
SELECT g.first_line_id, a.line_id, a.title, g.n_copies FROM articles a JOIN groups g USING (title, text)
"""

ARTICLE_KEYWORDS = _ARTICLES + _TOKENS + """,
times AS (SELECT a.line_id, u.token, count(*)::BIGINT AS n_times
          FROM articles a, unnest(string_split(a.text, ' ')) AS u(token) WHERE u.token <> '' GROUP BY ALL),
freq AS (SELECT token, count(*) AS n_docs FROM postings GROUP BY token),
scored AS (SELECT line_id, token, n_times,
                  round(n_times * ln(((SELECT count(*) FROM articles) + 1) / (n_docs + 1)), 6) AS score
           FROM times JOIN freq USING (token)),
ranked AS (SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY score DESC, token) AS INTEGER) AS rank,
                  token, n_times, score FROM scored)
SELECT * FROM ranked WHERE rank <= 10
"""

# Padding both sides with a space states "between spaces or the ends of the text".
TITLE_MENTIONS = _ARTICLES + """,
titles AS (SELECT DISTINCT title FROM articles WHERE title <> '')
SELECT t.title, count(*)::BIGINT AS n_docs
FROM titles t JOIN articles a ON a.title <> t.title AND contains(' ' || a.text || ' ', ' ' || t.title || ' ')
GROUP BY t.title ORDER BY n_docs DESC, t.title
"""

RANKING_CHANGES = _ARTICLES + _TERMS + """,
last AS (SELECT max(arrived_at)::DATE AS day FROM dump_lines),
counts AS (SELECT p.term, count_if(a.arrived_at::DATE <= l.day - 7)::BIGINT AS n_docs_first, count(*)::BIGINT AS n_docs_last
           FROM pairs p JOIN articles a USING (line_id), last l GROUP BY p.term),
ranked AS (SELECT *, CASE WHEN n_docs_first > 0 THEN row_number() OVER (ORDER BY n_docs_first DESC, term) END AS f,
                  row_number() OVER (ORDER BY n_docs_last DESC, term) AS l FROM counts)
SELECT term, n_docs_first, n_docs_last, f::INTEGER AS rank_first, l::INTEGER AS rank_last,
       (f - l)::INTEGER AS rank_change FROM ranked
"""

PHRASE_IN_THE = _ARTICLES + """,
split AS (SELECT line_id, title, string_split(text, ' ') AS words FROM articles),
found AS (SELECT line_id, title,
                 list_filter(range(1, len(words)), lambda i: words[i] = 'in' AND words[i + 1] = 'the') AS positions FROM split)
SELECT line_id, title, positions::INT[] AS positions FROM found WHERE len(positions) > 0
"""

RANKED_SEARCH = _ARTICLES + """,
split AS (SELECT line_id, title, list_filter(string_split(text, ' '), lambda w: w <> '') AS words FROM articles),
size AS (SELECT count(*) AS n_all, avg(len(words)) AS mean FROM split),
hits AS (SELECT s.line_id, s.title, len(s.words) AS l, t.term, len(list_filter(s.words, lambda w: w = t.term)) AS f
         FROM split s JOIN (SELECT DISTINCT term FROM term_sets WHERE set_name = '{terms}' AND term IS NOT NULL) t
           ON list_contains(s.words, t.term)),
rare AS (SELECT term, count(*) AS n FROM hits GROUP BY term),
scores AS (SELECT line_id, title,
                  round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
           FROM hits JOIN rare USING (term), size GROUP BY line_id, title)
SELECT (row_number() OVER (ORDER BY score DESC, line_id))::INT AS rank, line_id, title, score
FROM scores ORDER BY rank LIMIT 10
"""

MISSPELLED_MENTIONS = _ARTICLES + """,
listed AS (SELECT DISTINCT term FROM term_sets WHERE set_name = '{terms}' AND term IS NOT NULL),
split AS (SELECT line_id, list_distinct(string_split(text, ' ')) AS words FROM articles),
tokens AS (SELECT line_id, words, unnest(words) AS token FROM split),
near AS (SELECT t.term, w.token FROM (SELECT DISTINCT token FROM tokens WHERE token <> '') w, listed t
         WHERE abs(length(w.token) - length(t.term)) <= 1 AND w.token NOT IN (SELECT term FROM listed)
           AND len(list_filter(range(0, greatest(length(w.token), length(t.term)) + 1), lambda i:
             (length(w.token) = length(t.term) AND w.token <> t.term
               AND w.token[:i] = t.term[:i] AND w.token[i + 2:] = t.term[i + 2:])
             OR (length(w.token) = length(t.term) + 1 AND w.token[:i] = t.term[:i] AND w.token[i + 2:] = t.term[i + 1:])
             OR (length(w.token) + 1 = length(t.term) AND w.token[:i] = t.term[:i] AND w.token[i + 1:] = t.term[i + 2:]))) > 0)
SELECT n.term, n.token, count(*) AS n_docs, count_if(NOT list_contains(t.words, n.term))::BIGINT AS n_missed
FROM near n JOIN tokens t ON t.token = n.token GROUP BY n.term, n.token
"""

LANDING_BURSTS = """
WITH lines AS (SELECT DISTINCT line_id, dump_file, arrived_at FROM dump_lines),
steps AS (SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY dump_file ORDER BY arrived_at) AS step FROM lines),
numbered AS (SELECT *, count_if(step IS NULL OR step > INTERVAL 1 HOUR)
                         OVER (PARTITION BY dump_file ORDER BY arrived_at RANGE UNBOUNDED PRECEDING) AS burst FROM steps),
bursts AS (SELECT dump_file, min(arrived_at) AS burst_start, max(arrived_at) AS burst_end, count(*)::BIGINT AS n_lines
           FROM numbered GROUP BY dump_file, burst)
SELECT *, (epoch_us(burst_start) - epoch_us(lag(burst_end) OVER (PARTITION BY dump_file ORDER BY burst_start))) / 1000000
            AS pause_seconds
FROM bursts
"""
