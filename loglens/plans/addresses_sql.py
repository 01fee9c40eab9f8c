"""DuckDB statements of what the address jobs return."""

from loglens.plans.revisions_sql import TYPED
from loglens.plans.traffic_sql import WITH_REQUESTS

ANONYMOUS_EDITS_BY_COUNTRY_SQL = f"""WITH {TYPED},
g AS (SELECT split_part(line, chr(9), 1) AS ip, max(split_part(line, chr(9), 2)) AS country FROM geo_lines WHERE contains(line, chr(9)) GROUP BY 1)
SELECT coalesce(g.country, 'n/a') AS country, count(*) AS edits, count(DISTINCT contributor) AS addresses, count(DISTINCT page_id) AS pages
FROM typed LEFT JOIN g ON g.ip = contributor WHERE anonymous GROUP BY 1"""

_ADDRESS = r"^(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
_BITS = " + ".join(f"CAST(split_part(ip, '.', {i + 1}) AS BIGINT) * {1 << 24 - 8 * i}" for i in range(4))

ESTIMATE_MISSING_COUNTRIES_SQL = f"""{WITH_REQUESTS},
k AS (SELECT *, {_BITS} AS bits FROM strict WHERE regexp_matches(ip, '{_ADDRESS}')),
m AS (SELECT ip, count(*) AS requests, {_BITS} AS bits FROM req
      WHERE regexp_matches(ip, '{_ADDRESS}') AND ip NOT IN (SELECT ip FROM strict) GROUP BY ip),
near AS (SELECT m.ip, k.country, 32 - CASE WHEN xor(m.bits, k.bits) = 0 THEN 0 ELSE length(bin(xor(m.bits, k.bits))) END AS prefix
         FROM m JOIN k ON m.bits // 16777216 = k.bits // 16777216),
best AS (SELECT ip, country, prefix, count(*) AS agreeing FROM near
         WHERE prefix = (SELECT max(prefix) FROM near o WHERE o.ip = near.ip) GROUP BY ALL),
one AS (SELECT ip, arg_max(country, (agreeing, country)) AS country, CAST(any_value(prefix) AS INTEGER) AS prefix,
               CAST(sum(agreeing) AS BIGINT) AS known, max(agreeing) AS agreeing FROM best GROUP BY ip)
SELECT m.ip, coalesce(one.country, 'n/a') AS country, prefix, coalesce(known, 0) AS known, coalesce(agreeing, 0) AS agreeing, requests
FROM m LEFT JOIN one ON m.ip = one.ip"""
