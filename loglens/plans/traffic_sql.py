"""DuckDB statements of what the web-log jobs return, used by the tests to check the Spark plans.

Each constant is a complete query over the raw tables ``access_lines`` and ``geo_lines``. The
parse is restated independently with DuckDB's own regex engine and ``strptime`` rather than
reusing the Spark expressions, so a mistake in one is not silently shared by the other.
"""

# Well-formed line: client, ident, user, [stamp], "request", status, bytes, optional "referrer",
# optional "agent" (from its quote to the last quote of the line). After the byte count come both,
# the referrer before an agent that never closes, the referrer alone, or no referrer.
_LINE_RE = (
    r'(?s)^([0-9.()]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} '
    r'[+-][0-9]{4})\] "(.*)" ([0-9]+) ([^ ]+) (?:"(.*?)" (".*")|(".*?") "|(".*") | ((?:".*")?))'
)

_REQUESTS = f"""
raw_lines AS (
    SELECT DISTINCT path, line_no, line, host, received_at FROM access_lines
),
shaped AS (
    SELECT *, regexp_extract(line, '{_LINE_RE}',
        ['ip', 'ts_raw', 'request', 'status', 'bytes', 'ref', 'agent_q', 'ref_q', 'ref_last', 'agent_only']) AS g
    FROM raw_lines
    WHERE regexp_matches(line, '{_LINE_RE}')
),
stamped AS (
    SELECT *, try_strptime(g.ts_raw, '%d/%b/%Y:%H:%M:%S %z') AS tsz FROM shaped
),
requests AS (
    SELECT path, line_no, line, host, received_at,
        g.ip AS ip, g.ts_raw AS ts_raw, g.request AS request,
        TRY_CAST(g.status AS INTEGER) AS status, g.bytes AS byte_token,
        CASE WHEN g.agent_q <> '' THEN g.ref WHEN g.ref_q || g.ref_last <> '' THEN (g.ref_q || g.ref_last)[2:-2] END AS referrer,
        CASE WHEN g.agent_q || g.agent_only <> '' THEN replace(g.agent_q || g.agent_only, '"', '') END AS agent,
        CASE WHEN len(string_split(g.request, ' ')) > 2 THEN string_split(g.request, ' ')[2] ELSE '' END AS url,
        (tsz AT TIME ZONE 'UTC') AS ts,
        strftime(strptime(substr(g.ts_raw, 1, 20), '%d/%b/%Y:%H:%M:%S'), '%Y-%m-%dT%H:%M:%S')
            || substr(g.ts_raw, 22, 3) || ':' || substr(g.ts_raw, 25, 2) AS ts_iso,
        CAST(strptime(substr(g.ts_raw, 1, 11), '%d/%b/%Y') AS DATE) AS log_date,
        substr(g.ts_raw, 13, 8) || substr(g.ts_raw, 22, 3) || ':' || substr(g.ts_raw, 25, 2) AS log_time
    FROM stamped
    WHERE tsz IS NOT NULL
),
req AS (
    SELECT *,
        CASE WHEN instr(url, 'index.php?title=') > 0 THEN regexp_extract(url, 'index\\.php\\?title=([^ &]*)', 1)
             WHEN instr(url, '/wiki/') > 0 THEN regexp_extract(url, '/wiki/([^ &]*)', 1) END AS page
    FROM requests
)"""

_LOOKUP = r"""
lenient AS (
    SELECT f[1] AS ip, max(f[2]) AS country
    FROM (SELECT string_split(line, chr(9)) AS f FROM geo_lines)
    WHERE len(f) >= 2 GROUP BY 1
),
strict AS (
    SELECT f[1] AS ip, max(f[2]) AS country
    FROM (SELECT string_split(regexp_replace(line, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), chr(9)) AS f
          FROM geo_lines)
    WHERE len(f) = 2 GROUP BY 1
)"""

# Requests (req), distinct raw lines and both lookups, for statements to select from.
WITH_REQUESTS = f"WITH {_REQUESTS},{_LOOKUP}"

INGEST_ACCESS_LOG_SQL = f"""{WITH_REQUESTS}
SELECT path, line_no, line, host, received_at, ip, ts_raw, request, status, referrer, agent, url,
       ts, ts_iso, log_date, log_time, page
FROM req"""

QUARANTINE_MALFORMED_LINES_SQL = f"""{WITH_REQUESTS}
SELECT r.path, r.line_no, r.line, r.host, r.received_at
FROM raw_lines r ANTI JOIN req q ON r.path = q.path AND r.line_no = q.line_no"""

GEOLOCATE_REQUESTS_SQL = f"""{WITH_REQUESTS}
SELECT q.path, q.line_no, q.ip, coalesce(l.country, 'n/a') AS country, q.line
FROM req q LEFT JOIN lenient l ON q.ip = l.ip"""

REQUESTS_BY_COUNTRY_SQL = f"""{WITH_REQUESTS}
SELECT l.country, count(*) AS n FROM req q JOIN lenient l ON q.ip = l.ip GROUP BY 1"""

TOP_COUNTRIES_SQL = f"""{WITH_REQUESTS},
c AS (SELECT l.country, count(*) AS n FROM req q JOIN lenient l ON q.ip = l.ip GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, country DESC) AS INTEGER) AS rank, country, n
FROM c ORDER BY n DESC, country DESC LIMIT 10"""

FIRST_PAGE_HITS_SQL = f"""{WITH_REQUESTS}
SELECT CAST(row_number() OVER (ORDER BY ts_iso, line) AS INTEGER) AS rank, ts_iso, line
FROM req WHERE page = 'Main_Page' ORDER BY ts_iso, line LIMIT 50"""

FIRST_GEOLOCATED_HITS_SQL = f"""{WITH_REQUESTS}
SELECT CAST(row_number() OVER (ORDER BY q.ts_iso, s.country, q.line) AS INTEGER) AS rank,
       q.ts_iso, s.country, q.line
FROM req q JOIN strict s ON q.ip = s.ip
WHERE q.page = 'Main_Page' ORDER BY q.ts_iso, s.country, q.line LIMIT 50"""

EARLIEST_HITS_PER_COUNTRY_SQL = f"""{WITH_REQUESTS}
SELECT country, rank, ts_iso, line FROM (
    SELECT s.country, q.ts_iso, q.line,
           CAST(row_number() OVER (PARTITION BY s.country ORDER BY q.ts_iso, q.line) AS INTEGER) AS rank
    FROM req q JOIN strict s ON q.ip = s.ip WHERE q.page = 'Main_Page')
WHERE rank <= 50"""

PAGE_HITS_BY_COUNTRY_SQL = f"""{WITH_REQUESTS},
c AS (SELECT s.country, count(*) AS n FROM req q JOIN strict s ON q.ip = s.ip
      WHERE q.page = 'Main_Page' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n, country) AS INTEGER) AS rank, country, n FROM c"""

PAGE_HITS_BY_COUNTRY_TEXT_ORDER_SQL = f"""{WITH_REQUESTS},
c AS (SELECT s.country, count(*) AS n FROM req q JOIN strict s ON q.ip = s.ip
      WHERE q.page = 'Main_Page' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY CAST(n AS VARCHAR), country) AS INTEGER) AS rank, country, n FROM c"""

GEOLOCATED_PREVIEW_SQL = f"""{WITH_REQUESTS},
g AS (SELECT q.ip, coalesce(l.country, 'n/a') AS country, q.line FROM req q LEFT JOIN lenient l ON q.ip = l.ip)
SELECT CAST(row_number() OVER (ORDER BY ip, line) AS INTEGER) AS rank, ip, country, line
FROM g ORDER BY ip, line LIMIT 50"""

UNMATCHED_REQUESTS_SQL = f"""{WITH_REQUESTS}
SELECT q.path, q.line_no, q.ip, q.line FROM req q ANTI JOIN lenient l ON q.ip = l.ip"""

JOIN_AUDIT_SQL = f"""{WITH_REQUESTS}
SELECT (SELECT count(*) FROM geo_lines) AS lookup_rows,
       (SELECT count(*) FROM (SELECT DISTINCT path, line_no FROM access_lines)) AS log_lines,
       (SELECT count(*) FROM req) AS valid_rows,
       (SELECT count(*) FROM req q ANTI JOIN lenient l ON q.ip = l.ip) AS unmatched_rows"""

LOAD_GEO_LOOKUP_SQL = f"{WITH_REQUESTS} SELECT ip, country FROM lenient"

LOAD_GEO_LOOKUP_STRICT_SQL = f"{WITH_REQUESTS} SELECT ip, country FROM strict"

GEO_LOOKUP_REJECTS_SQL = r"""
SELECT path, line_no, line,
       CASE WHEN len(f) >= 3 THEN 'extra_fields'
            WHEN instr(line, chr(9)) > 0 THEN 'blank_country' ELSE 'no_tab' END AS reason
FROM (SELECT *, string_split(regexp_replace(line, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), chr(9)) AS f
      FROM geo_lines)
WHERE len(f) <> 2"""

GEO_LOOKUP_CONFLICTS_SQL = """
SELECT ip, list_sort(list(DISTINCT country)) AS countries, max(country) AS chosen
FROM (SELECT f[1] AS ip, f[2] AS country
      FROM (SELECT string_split(line, chr(9)) AS f FROM geo_lines) WHERE len(f) >= 2)
GROUP BY ip HAVING count(DISTINCT country) >= 2"""

ROUTE_MIXED_INPUT_SQL = """
SELECT CASE WHEN contains(path, 'to_country') THEN 'lookup' ELSE 'log' END AS side, path, line_no, line
FROM (SELECT path, line_no, line FROM access_lines UNION ALL SELECT path, line_no, line FROM geo_lines)"""

REQUESTS_BY_STATUS_SQL = f"{WITH_REQUESTS} SELECT status, count(*) AS n FROM req GROUP BY 1"

REQUESTS_BY_DAY_SQL = f"{WITH_REQUESTS} SELECT log_date, count(*) AS n FROM req GROUP BY 1"

PAGE_HITS_BY_DAY_SQL = f"{WITH_REQUESTS} SELECT log_date, count(*) AS n FROM req WHERE page = 'Main_Page' GROUP BY 1"

HITS_BY_HOUR_OF_DAY_SQL = f"{WITH_REQUESTS} SELECT CAST(substr(log_time, 1, 2) AS INTEGER) AS hour, count(*) AS n FROM req GROUP BY 1"

REQUESTS_BY_COUNTRY_MONTH_SQL = f"""{WITH_REQUESTS}
SELECT coalesce(l.country, 'n/a') AS country, strftime(q.log_date, '%Y-%m') AS month, count(*) AS n
FROM req q LEFT JOIN lenient l ON q.ip = l.ip GROUP BY 1, 2"""

DISTINCT_VISITORS_BY_COUNTRY_SQL = f"""{WITH_REQUESTS}
SELECT coalesce(l.country, 'n/a') AS country, count(DISTINCT q.ip) AS visitors, count(*) AS n
FROM req q LEFT JOIN lenient l ON q.ip = l.ip GROUP BY 1"""

TOP_PAGES_SQL = f"""{WITH_REQUESTS},
c AS (SELECT page, count(*) AS n FROM req WHERE page IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, page DESC) AS INTEGER) AS rank, page, n
FROM c ORDER BY n DESC, page DESC LIMIT 20"""

TOP_PAGES_PER_COUNTRY_SQL = f"""{WITH_REQUESTS},
c AS (SELECT coalesce(l.country, 'n/a') AS country, q.page, count(*) AS n
      FROM req q LEFT JOIN lenient l ON q.ip = l.ip WHERE q.page IS NOT NULL GROUP BY 1, 2)
SELECT country, rank, page, n FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, page DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 5"""

TOP_IPS_SQL = f"""{WITH_REQUESTS},
c AS (SELECT ip, count(*) AS n FROM req GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip DESC) AS INTEGER) AS rank, ip, n
FROM c ORDER BY n DESC, ip DESC LIMIT 1000"""

TOP_UNMATCHED_IPS_SQL = f"""{WITH_REQUESTS},
c AS (SELECT q.ip, count(*) AS n FROM req q ANTI JOIN lenient l ON q.ip = l.ip GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip DESC) AS INTEGER) AS rank, ip, n
FROM c ORDER BY n DESC, ip DESC LIMIT 1000"""

PAGE_FIRST_SEEN_SQL = f"""{WITH_REQUESTS}
SELECT page, min(ts) AS first_ts, min(ts_iso) AS first_ts_iso, count(*) AS n
FROM req WHERE page IS NOT NULL GROUP BY 1"""

ERROR_RATE_BY_PAGE_SQL = f"""{WITH_REQUESTS}
SELECT page, count(*) AS n, count(*) FILTER (WHERE status >= 400) AS n_error,
       CAST(count(*) FILTER (WHERE status >= 400) AS DOUBLE) / count(*) AS error_rate
FROM req WHERE page IS NOT NULL GROUP BY 1"""

BYTES_SERVED_BY_PAGE_SQL = f"""{WITH_REQUESTS}
SELECT page, count(*) AS n,
       CAST(coalesce(sum(CASE WHEN regexp_matches(byte_token, '^[0-9]+$') THEN CAST(byte_token AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM req WHERE page IS NOT NULL GROUP BY 1"""

TOP_REFERRER_HOSTS_SQL = f"""{WITH_REQUESTS},
h AS (SELECT lower(regexp_extract(substr(referrer, instr(referrer, '://') + 3), '^([^/?:]*)', 1)) AS referrer_host
      FROM req WHERE instr(referrer, '://') > 0),
c AS (SELECT referrer_host, count(*) AS n FROM h GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, referrer_host DESC) AS INTEGER) AS rank, referrer_host, n
FROM c ORDER BY n DESC, referrer_host DESC LIMIT 20"""

INTERNAL_REFERRAL_EDGES_SQL = f"""{WITH_REQUESTS},
e AS (SELECT CASE WHEN instr(referrer, 'index.php?title=') > 0 THEN regexp_extract(referrer, 'index\\.php\\?title=([^ &]*)', 1)
                  WHEN instr(referrer, '/wiki/') > 0 THEN regexp_extract(referrer, '/wiki/([^ &]*)', 1) END AS src_page,
             page AS dst_page
      FROM req)
SELECT src_page, dst_page, count(*) AS n FROM e
WHERE src_page IS NOT NULL AND dst_page IS NOT NULL GROUP BY 1, 2"""

TOP_USER_AGENTS_SQL = f"""{WITH_REQUESTS},
c AS (SELECT agent, count(*) AS n FROM req GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, agent DESC NULLS LAST) AS INTEGER) AS rank, agent, n
FROM c ORDER BY n DESC, agent DESC NULLS LAST LIMIT 20"""

TOP_SEARCH_TERMS_SQL = f"""{WITH_REQUESTS},
t AS (SELECT lower(replace(split_part(substr(url, instr(url, 'search=') + 7), '&', 1), '+', ' ')) AS term
      FROM req WHERE instr(url, 'search=') > 0),
c AS (SELECT term, count(*) AS n FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term DESC) AS INTEGER) AS rank, term, n
FROM c ORDER BY n DESC, term DESC LIMIT 20"""

DUPLICATE_LOG_LINES_SQL = """
SELECT path, line_no, any_value(line) AS line, count(*) AS copies
FROM access_lines GROUP BY path, line_no HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = f"""{WITH_REQUESTS}
SELECT path, line_no, ts, (received_at AT TIME ZONE 'UTC') AS received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM req
WHERE received_at IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > CAST(3600000000 AS BIGINT)"""

REQUESTS_BY_HOST_SQL = f"""{WITH_REQUESTS}
SELECT r.host, count(*) AS lines, count(q.path) AS valid, count(*) - count(q.path) AS invalid
FROM raw_lines r LEFT JOIN req q ON r.path = q.path AND r.line_no = q.line_no
GROUP BY r.host"""

VISITOR_SESSIONS_SQL = f"""{WITH_REQUESTS},
g AS (SELECT ip, ts, page,
             CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > CAST(1800000000 AS BIGINT)
                  THEN 1 ELSE 0 END AS new_session
      FROM req WINDOW w AS (PARTITION BY ip ORDER BY ts)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY ts, new_session DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n, count(DISTINCT page) AS pages
FROM s GROUP BY ip, sid"""

SESSION_STATS_BY_COUNTRY_SQL = f"""{WITH_REQUESTS},
g AS (SELECT ip, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > CAST(1800000000 AS BIGINT)
                  THEN 1 ELSE 0 END AS new_session
      FROM req WINDOW w AS (PARTITION BY ip ORDER BY ts)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY ts, new_session DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
v AS (SELECT ip, count(*) AS n, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS secs FROM s GROUP BY ip, sid)
SELECT coalesce(l.country, 'n/a') AS country, count(*) AS sessions,
       avg(CAST(n AS DOUBLE)) AS avg_requests, avg(CAST(secs AS DOUBLE)) AS avg_seconds
FROM v LEFT JOIN lenient l ON v.ip = l.ip GROUP BY 1"""


DAILY_COUNTRY_COUNTS_INCREMENTAL_SQL = f"""{WITH_REQUESTS}
SELECT q.log_date, coalesce(l.country, 'n/a') AS country, count(*) AS n
FROM req q LEFT JOIN lenient l ON q.ip = l.ip GROUP BY 1, 2"""

CRAWLER_SHARE_BY_DAY_SQL = f"""{WITH_REQUESTS}
SELECT log_date, count(*) AS n,
       count(*) FILTER (WHERE coalesce(regexp_matches(agent, '(?i)(bot|crawler|spider|slurp)'), false)) AS n_crawler,
       CAST(count(*) FILTER (WHERE coalesce(regexp_matches(agent, '(?i)(bot|crawler|spider|slurp)'), false)) AS DOUBLE)
           / count(*) AS crawler_share
FROM req GROUP BY 1"""

PAGE_EDIT_TRAFFIC_SQL = f"""{WITH_REQUESTS},
rev AS (SELECT DISTINCT f[1] AS rev_id, replace(f[5], ' ', '_') AS page
        FROM (SELECT string_split(line, chr(9)) AS f FROM revision_lines)
        WHERE len(f) >= 6 AND regexp_matches(f[1], '^[0-9]+$')),
e AS (SELECT page, count(*) AS revisions FROM rev GROUP BY 1),
h AS (SELECT page, count(*) AS hits FROM req WHERE page IS NOT NULL GROUP BY 1)
SELECT coalesce(e.page, h.page) AS page, coalesce(e.revisions, 0) AS revisions, coalesce(h.hits, 0) AS hits
FROM e FULL OUTER JOIN h ON e.page = h.page"""

REFERRER_SEARCH_KEYWORDS_SQL = f"""{WITH_REQUESTS},
k AS (SELECT page, unnest(string_split(lower(replace(regexp_extract(referrer, '[?&]q=([^&]*)', 1), '+', ' ')), ' ')) AS keyword
      FROM req WHERE page IS NOT NULL AND regexp_matches(referrer, '[?&]q='))
SELECT page, keyword, count(*) AS n FROM k WHERE keyword <> '' GROUP BY 1, 2"""
