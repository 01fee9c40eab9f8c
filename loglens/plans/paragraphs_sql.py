"""DuckDB statement of the paragraph table."""

_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

INGEST_BOOK_CORPUS_SQL = rf"""WITH t AS (SELECT path, line_no, regexp_replace(text, '^{_SPACE}|{_SPACE}$', '', 'g') AS text FROM book_lines),
s AS (SELECT path, min(line_no) FILTER (starts_with(text, '*** START OF')) AS a FROM t GROUP BY 1),
e AS (SELECT t.path, any_value(a) AS a, min(line_no) FILTER (starts_with(text, '*** END OF') AND line_no > coalesce(a, -1)) AS z
      FROM t JOIN s ON t.path = s.path GROUP BY 1),
body AS (SELECT t.*, nullif(regexp_extract(text, '^CHAPTER ([0-9]+)$', 1), '') AS heading
         FROM t JOIN e ON t.path = e.path WHERE line_no > coalesce(a, -1) AND (z IS NULL OR line_no < z)),
m AS (SELECT *, text <> '' AND heading IS NULL AS inside, last_value(heading IGNORE NULLS) OVER w AS chapter,
             lag(text <> '' AND heading IS NULL) OVER w AS open FROM body WINDOW w AS (PARTITION BY path ORDER BY line_no)),
n AS (SELECT *, count(*) FILTER (inside AND NOT coalesce(open, false)) OVER (PARTITION BY path ORDER BY line_no) AS paragraph_no FROM m)
SELECT path, paragraph_no, any_value(chapter) AS chapter, min(line_no) AS first_line, max(line_no) AS last_line,
       string_agg(regexp_replace(text, '{_SPACE}', ' ', 'g'), ' ' ORDER BY line_no) AS text
FROM n WHERE inside GROUP BY path, paragraph_no"""
