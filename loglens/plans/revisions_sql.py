"""DuckDB statements of what the revision-dump jobs return (over the raw table ``revision_lines``)."""

_MONTHS = r"""
m AS (
    SELECT *, len(f) AS nf,
           CASE WHEN len(f) >= 3 AND instr(split_part(f[3], ' ', 1), '-') > 0
                THEN split_part(split_part(f[3], ' ', 1), '-', 1) || '-' || split_part(split_part(f[3], ' ', 1), '-', 2)
           END AS month
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM revision_lines)
)"""

_REVISIONS = r"""
rev AS (
    SELECT f[1] AS rev_id, f[3] AS stamp, f[4] AS contributor, f[5] AS title
    FROM (SELECT string_split(line, chr(9)) AS f FROM revision_lines)
    WHERE len(f) >= 6 AND regexp_matches(f[1], '^[0-9]+$')
)"""

MONTHLY_COUNTS_SQL = f"""WITH {_MONTHS}
SELECT month, count(*) AS n FROM m WHERE month IS NOT NULL GROUP BY 1 ORDER BY 1"""

REVISION_MONTH_REJECTS_SQL = f"""WITH {_MONTHS}
SELECT path, line_no, line, CASE WHEN nf < 3 THEN 'fields' ELSE 'date' END AS reason
FROM m WHERE month IS NULL"""

MONTHLY_COUNTS_CUMULATIVE_SQL = f"""WITH {_MONTHS},
c AS (SELECT month, count(*) AS n FROM m WHERE month IS NOT NULL GROUP BY 1)
SELECT month, n, CAST(sum(n) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM c"""

MONTHLY_GROWTH_SQL = f"""WITH {_MONTHS},
c AS (SELECT month, count(*) AS n FROM m WHERE month IS NOT NULL GROUP BY 1)
SELECT month, n, lag(n) OVER (ORDER BY month) AS prev_n, n - lag(n) OVER (ORDER BY month) AS change FROM c"""

DAILY_REVISION_COUNTS_SQL = r"""
SELECT substr(f[3], 1, 10) AS day, count(*) AS n
FROM (SELECT string_split(line, chr(9)) AS f FROM revision_lines)
WHERE len(f) >= 3 AND regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
GROUP BY 1"""

TOP_EDITED_PAGES_SQL = f"""WITH {_REVISIONS},
c AS (SELECT title, count(DISTINCT rev_id) AS n FROM rev GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, title DESC) AS INTEGER) AS rank, title, n
FROM c ORDER BY n DESC, title DESC LIMIT 20"""

TOP_EDITORS_SQL = f"""WITH {_REVISIONS},
c AS (SELECT contributor, count(DISTINCT rev_id) AS n FROM rev GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, contributor DESC) AS INTEGER) AS rank, contributor, n
FROM c ORDER BY n DESC, contributor DESC LIMIT 20"""

ACTIVE_EDITORS_BY_MONTH_SQL = f"""WITH {_REVISIONS},
r AS (SELECT *, CASE WHEN instr(split_part(stamp, ' ', 1), '-') > 0
                     THEN split_part(split_part(stamp, ' ', 1), '-', 1) || '-' || split_part(split_part(stamp, ' ', 1), '-', 2)
                END AS month FROM rev)
SELECT month, count(DISTINCT contributor) AS editors, count(DISTINCT rev_id) AS revisions
FROM r WHERE month IS NOT NULL GROUP BY 1"""

TYPED = r"""
typed AS (
    SELECT CAST(f[1] AS BIGINT) AS rev_id, CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS page_id,
           coalesce(try_strptime(trim(f[3], ' '), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(f[3], ' '), '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(trim(f[3], ' '), '%Y-%m-%d')) AS ts,
           f[4] AS contributor,
           regexp_full_match(f[4], '[0-9]{1,3}([.][0-9]{1,3}){3}')
               AND list_max([TRY_CAST(x AS INTEGER) for x in string_split(f[4], '.')]) <= 255 AS anonymous,
           f[5] AS title, CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS bytes, f[7] AS summary, path, line_no
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM revision_lines)
    WHERE len(f) >= 6 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY path, line_no) = 1
)"""

INGEST_REVISION_DUMP_SQL = f"WITH {TYPED} SELECT * FROM typed"

WIKI_SIZE_BY_MONTH_SQL = f"""WITH {TYPED},
r AS (SELECT *, date_trunc('month', ts) AS m FROM typed WHERE page_id IS NOT NULL AND ts IS NOT NULL AND bytes IS NOT NULL),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM r), (SELECT max(m) FROM r), INTERVAL 1 MONTH)) AS m),
at_end AS (SELECT months.m AS month_end, r.page_id, min(r.m) AS born, arg_max(r.bytes, (r.ts, r.rev_id)) AS bytes
           FROM months JOIN r ON r.m <= months.m GROUP BY 1, 2)
SELECT strftime(month_end, '%Y-%m') AS month, count(*) FILTER (born = month_end) AS new_pages, count(*) AS pages, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM at_end GROUP BY month_end"""
