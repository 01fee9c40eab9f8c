"""DuckDB statements of what the visitor jobs return."""

from loglens.plans.traffic_sql import WITH_REQUESTS

RELATED_PAGES_SQL = f"""{WITH_REQUESTS},
reads AS (SELECT DISTINCT ip, split_part(page, '?', 1) AS page FROM req
          WHERE status = 200 AND split_part(page, '?', 1) <> '' AND NOT starts_with(page, 'Special:')
            AND NOT regexp_matches(coalesce(agent, ''), '(?i)bot|crawler|spider|slurp')),
sizes AS (SELECT page, count(*) AS n FROM reads GROUP BY 1),
pairs AS (SELECT a.page, b.page AS related_page, count(*) AS shared FROM reads a JOIN reads b ON a.ip = b.ip AND a.page <> b.page GROUP BY 1, 2),
rated AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity
          FROM pairs p JOIN sizes x ON p.page = x.page JOIN sizes y ON p.related_page = y.page)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page DESC) AS INTEGER) AS rank,
       related_page, shared, similarity
FROM rated QUALIFY rank <= 10"""

SEARCH_FOLLOW_THROUGH_SQL = f"""{WITH_REQUESTS},
g AS (SELECT ip, ts, url, page,
             CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > CAST(1800000000 AS BIGINT)
                  THEN 1 ELSE 0 END AS new_session
      FROM req WINDOW w AS (PARTITION BY ip ORDER BY ts)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM g),
l AS (SELECT *, max(ts) FILTER (page <> '' AND NOT starts_with(page, 'Special:')) OVER (PARTITION BY ip, sid) AS last_page FROM s),
t AS (SELECT lower(replace(split_part(substr(url, instr(url, 'search=') + 7), '&', 1), '+', ' ')) AS term,
             coalesce(last_page > ts, false) AS followed
      FROM l WHERE instr(url, 'search=') > 0)
SELECT term, count(*) AS searches, count(*) FILTER (followed) AS followed, count(*) FILTER (followed) / count(*) AS share FROM t GROUP BY 1"""

VISITOR_RETENTION_SQL = f"""{WITH_REQUESTS},
m AS (SELECT DISTINCT ip, strftime(log_date, '%Y-%m') AS month FROM req),
c AS (SELECT *, min(month) OVER (PARTITION BY ip) AS cohort FROM m)
SELECT cohort, month, count(*) AS visitors, count(*) / (SELECT count(DISTINCT ip) FROM c d WHERE d.cohort = c.cohort) AS share
FROM c GROUP BY 1, 2"""

ROLLING_ACTIVE_VISITORS_SQL = f"""{WITH_REQUESTS},
v AS (SELECT DISTINCT ip, log_date AS d FROM req),
f AS (SELECT ip, min(d) AS d FROM v GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM v), (SELECT max(d) FROM v), INTERVAL 1 DAY)) AS DATE) AS log_date)
SELECT log_date, count(DISTINCT ip) FILTER (v.d = log_date) AS visitors_1d, count(DISTINCT ip) FILTER (v.d > log_date - 7) AS visitors_7d,
       count(DISTINCT ip) AS visitors_30d, (SELECT count(*) FROM f WHERE f.d = log_date) AS new_visitors
FROM days LEFT JOIN v ON v.d <= log_date AND v.d > log_date - 30 GROUP BY log_date"""
