"""DuckDB statements of what the page jobs return."""

from loglens.plans.revisions_sql import TYPED
from loglens.plans.traffic_sql import WITH_REQUESTS

MISSING_PAGE_SUGGESTIONS_SQL = f"""{WITH_REQUESTS}, {TYPED},
have AS (SELECT DISTINCT replace(title, ' ', '_') AS title FROM typed WHERE title <> ''),
want AS (SELECT split_part(page, '?', 1) AS page, count(*) AS requests FROM req GROUP BY 1),
miss AS (SELECT * FROM want WHERE page <> '' AND NOT starts_with(page, 'Special:') AND page NOT IN (SELECT title FROM have)),
near AS (SELECT page, title, levenshtein(page, title) AS d FROM miss JOIN have ON abs(length(page) - length(title)) <= 2 AND levenshtein(page, title) <= 2)
SELECT miss.page, any_value(requests) AS requests, arg_max(title, (-d, title)) AS suggestion, CAST(min(d) AS INTEGER) AS distance
FROM miss LEFT JOIN near ON miss.page = near.page GROUP BY miss.page"""
