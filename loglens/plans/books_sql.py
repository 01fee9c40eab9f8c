"""DuckDB statements of what the book-corpus jobs return (over the raw table ``book_lines``)."""

# Tokens: runs of characters other than space, tab, CR, LF; lower-cased, non-letters deleted.
_WORDS = r"""
tok AS (
    SELECT path, line_no, unnest(regexp_extract_all(lower(text), '[^ \t\r\n]+')) AS t FROM book_lines
),
words AS (
    SELECT path, regexp_replace(t, '[^\pL]', '', 'g') AS word FROM tok
)"""

WORD_COUNTS_SQL = f"WITH {_WORDS} SELECT word, count(*) AS n FROM words GROUP BY 1"

TOP_WORDS_SQL = f"""WITH {_WORDS},
c AS (SELECT word, count(*) AS n FROM words GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word DESC LIMIT 10"""

WORD_COUNTS_PER_BOOK_SQL = f"WITH {_WORDS} SELECT path, word, count(*) AS n FROM words GROUP BY 1, 2"

TOP_WORDS_PER_BOOK_SQL = f"""WITH {_WORDS},
c AS (SELECT path, word, count(*) AS n FROM words GROUP BY 1, 2)
SELECT path, rank, word, n FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY path ORDER BY n DESC, word DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 10"""

DISTINCT_WORDS_PER_BOOK_SQL = f"""WITH {_WORDS},
v AS (SELECT path, count(*) AS tokens, count(DISTINCT word) AS words FROM words GROUP BY 1),
l AS (SELECT path, count(*) AS lines FROM book_lines GROUP BY 1)
SELECT l.path, l.lines, coalesce(v.tokens, 0) AS tokens, coalesce(v.words, 0) AS words
FROM l LEFT JOIN v ON l.path = v.path"""

WORD_TFIDF_PER_BOOK_SQL = f"""WITH {_WORDS},
c AS (SELECT path, word, count(*) AS n FROM words WHERE word <> '' GROUP BY 1, 2),
b AS (SELECT path, sum(n) AS len FROM c GROUP BY 1),
d AS (SELECT word, count(*) AS df FROM c GROUP BY 1),
nb AS (SELECT count(DISTINCT path) AS nb FROM book_lines)
SELECT c.path, c.word, c.n / b.len AS tf, ln(nb.nb / d.df) AS idf, (c.n / b.len) * ln(nb.nb / d.df) AS tfidf
FROM c JOIN b ON c.path = b.path JOIN d ON c.word = d.word, nb"""

TOP_BIGRAMS_SQL = r"""
WITH w AS (
    SELECT path, line_no,
           list_filter(list_transform(regexp_extract_all(lower(text), '[^ \t\r\n]+'),
                                      lambda x: regexp_replace(x, '[^\pL]', '', 'g')), lambda x: x <> '') AS ws
    FROM book_lines
),
p AS (SELECT ws[i] AS first, ws[i + 1] AS second FROM w, range(1, len(ws)) AS r(i)),
c AS (SELECT first, second, count(*) AS n FROM p GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first DESC, second DESC) AS INTEGER) AS rank, first, second, n
FROM c ORDER BY n DESC, first DESC, second DESC LIMIT 20"""

BOOK_VOCABULARY_SIMILARITY_SQL = f"""WITH {_WORDS},
v AS (SELECT DISTINCT path, word FROM words WHERE word <> ''),
paths AS (SELECT DISTINCT path FROM book_lines),
sz AS (SELECT p.path, count(v.word) AS size FROM paths p LEFT JOIN v ON p.path = v.path GROUP BY 1),
sh AS (SELECT a.path AS path_a, b.path AS path_b, count(*) AS shared
       FROM v a JOIN v b ON a.word = b.word AND a.path < b.path GROUP BY 1, 2)
SELECT x.path AS path_a, y.path AS path_b, CAST(coalesce(sh.shared, 0) AS BIGINT) AS shared,
       CASE WHEN x.size + y.size - coalesce(sh.shared, 0) > 0
            THEN coalesce(sh.shared, 0) / (x.size + y.size - coalesce(sh.shared, 0)) END AS jaccard
FROM sz x JOIN sz y ON x.path < y.path LEFT JOIN sh ON sh.path_a = x.path AND sh.path_b = y.path"""

WORD_INDEX_SQL = r"""WITH tok AS (
    SELECT path, line_no, regexp_replace(unnest(regexp_extract_all(lower(text), '[^ \t\r\n]+')), '[^\pL]', '', 'g') AS word FROM book_lines)
SELECT word, path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM tok WHERE word <> '' GROUP BY 1, 2"""
