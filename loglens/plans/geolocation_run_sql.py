"""DuckDB statement of what the geolocation run reports."""

from loglens.plans.traffic_sql import WITH_REQUESTS

GEOLOCATION_RUN_REPORT_SQL = f"""{WITH_REQUESTS}
SELECT 'log' AS kind, r.path, count(*) AS lines, count(*) FILTER (q.path IS NULL) AS rejected,
       count(*) FILTER (q.path IS NOT NULL AND l.ip IS NULL) AS unmatched
FROM raw_lines r LEFT JOIN req q ON r.path = q.path AND r.line_no = q.line_no LEFT JOIN lenient l ON q.ip = l.ip GROUP BY r.path
UNION ALL
SELECT 'lookup', path, count(*), count(*) FILTER (instr(line, chr(9)) = 0), NULL FROM (SELECT DISTINCT * FROM geo_lines) GROUP BY path"""
