"""Plan shape: no Python in the data path, one regex match per line, bounded broadcasts and
top-k without a full sort."""

from __future__ import annotations

from loglens.functions.logline import LOG_LINE_PATTERN
from loglens.plans import books, revisions, traffic


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small_tables):
    for job in (traffic.top_countries, traffic.first_page_hits, traffic.visitor_sessions,
                revisions.monthly_counts, books.top_words):
        plan = physical(job(spark, small_tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_line_regex_evaluated_once(spark, small_tables):
    plan = physical(traffic.first_page_hits(spark, small_tables))
    holders = [line for line in plan.splitlines() if LOG_LINE_PATTERN[:40] in line]
    # Only generators hold the pattern: the one rewrite per line, and the field stage whose exact
    # path runs only for lines that contain the separator character.
    assert holders and all("Generate" in line for line in holders)
    assert sum(line.count("regexp_replace(") for line in holders) == 1


def test_lookup_is_broadcast_and_log_not_shuffled_for_join(spark, small_tables):
    plan = physical(traffic.requests_by_country(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_uses_bounded_operators(spark, small_tables):
    assert "TakeOrderedAndProject" in physical(traffic.top_countries(spark, small_tables))
    assert "WindowGroupLimit" in physical(traffic.first_page_hits(spark, small_tables))


def test_projection_reaches_the_scan(spark, small_tables):
    plan = physical(traffic.top_countries(spark, small_tables))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "access_lines" in line]
    assert schemas and all("host" not in s and "received_at" not in s for s in schemas)


def test_log_is_shuffled_once_for_deduplication(spark, small_tables):
    plan = physical(traffic.requests_by_country(spark, small_tables))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    on_logs = [line for line in exchanges if "path" in line]
    assert len(on_logs) == 1 and "REPARTITION" not in plan
    assert any("country" in line for line in exchanges)


def test_vocabulary_overlap_over_many_blocks(spark, monkeypatch):
    """Every pair of books appears with its shared words, whichever blocks they fall into."""
    from loglens.plans import books

    monkeypatch.setattr(books, "BOOKS_PER_BLOCK", 2)
    texts = {f"/books/{k}": {f"{chr(97 + w)}word" for w in range(26) if w % (k + 1) == 0} for k in range(9)} | {"/books/none": set()}
    rows = spark.createDataFrame([(p, 1, " ".join(words)) for p, words in texts.items()], "path string, line_no long, text string")
    got = {(r.path_a, r.path_b): r.shared for r in books.vocabulary_overlap(rows).collect()}
    assert got == {(a, b): len(texts[a] & texts[b]) for a in texts for b in texts if a < b}
