"""Book-corpus jobs: word counts, per-book rankings, tf-idf, bigrams and vocabulary overlap.

Words come from :func:`loglens.functions.text.words_of` (whitespace tokens, lower-cased, letters
only; a token without letters is the word ''). Every count is a partially aggregated ``groupBy``,
so frequent words such as 'the' or '' cost one row per task before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import words_of
from loglens.operators.lookup import spread_join
from loglens.operators.ranking import count_by, top_n_by_count
from loglens.session import materialize, new_work_dir
from loglens.sources.lines import read_table


# Books that one task compares with as many others, and slices of the words it looks at in turn:
# together they bound what a task holds, however many books there are.
BOOKS_PER_BLOCK, WORD_SLICES = 128, 8


def tokens(books: DataFrame, keep_path: bool = False) -> DataFrame:
    """One row per token: ``word`` (and ``path`` when asked)."""
    cols = ["path"] if keep_path else []
    return books.select(*cols, F.explode(words_of(F.col("text"))).alias("word"))


def word_counts_of(books: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Tokens per word over the corpus."""
    words = tokens(books)
    if not keep_empty:
        words = words.filter(F.col("word") != "")
    return count_by(words, "word")


def _books(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "book_lines")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the corpus with its token count."""
    return word_counts_of(_books(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, n: int = 10, keep_empty: bool = True) -> DataFrame:
    """The ``n`` most frequent words; ties go to the greater word. ``keep_empty=False`` leaves out
    the empty word (tokens without letters)."""
    return top_n_by_count(word_counts_of(_books(spark, tables_dir), keep_empty=keep_empty), "word", n)


def word_counts_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per (book path, word)."""
    return count_by(tokens(_books(spark, tables_dir), keep_path=True), "path", "word")


def top_words_per_book(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per book, the ``n`` most frequent words."""
    counts = count_by(tokens(_books(spark, tables_dir), keep_path=True), "path", "word")
    w = Window.partitionBy("path").orderBy(F.col("n").desc(), F.col("word").desc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "path", "rank", "word", "n")


def distinct_words_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: lines, tokens and distinct words ('' included)."""
    books = _books(spark, tables_dir)
    per_word = count_by(tokens(books, keep_path=True), "path", "word")
    vocab = per_word.groupBy("path").agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("words"))
    lines = count_by(books.select("path"), "path", name="lines")
    return lines.join(vocab, "path", "left").select(
        "path", "lines",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"))


def word_tfidf_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf-idf of every non-empty word of every book: tf = count / book's non-empty words,
    idf = ln(N / books containing the word).

    The counts are stored once, so the corpus is read once; words that most books share are spread
    over many tasks in the join with their number of books."""
    books = _books(spark, tables_dir)
    counts = materialize(count_by(tokens(books, keep_path=True).filter(F.col("word") != ""), "path", "word"))
    n_books = books.select("path").distinct().agg(F.count(F.lit(1))).scalar()
    book_len = counts.groupBy("path").agg(F.sum("n").alias("_len"))
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    scored = (
        spread_join(counts.join(book_len, "path"), df, "word")
        .select(
            "path", "word",
            (F.col("n") / F.col("_len")).alias("tf"),
            F.log(n_books / F.col("_df")).alias("idf"),
        )
    )
    return scored.withColumn("tfidf", F.col("tf") * F.col("idf"))


def top_bigrams(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent pairs of consecutive non-empty words within a line."""
    words = F.filter(words_of(F.col("text")), lambda w: w != "")
    pairs = F.arrays_zip(F.slice(F.col("_w"), 1, F.greatest(F.size("_w") - 1, F.lit(0))),
                         F.slice(F.col("_w"), 2, F.greatest(F.size("_w") - 1, F.lit(0))))
    bigrams = (
        _books(spark, tables_dir)
        .select(words.alias("_w"))
        .filter(F.size("_w") >= 2)
        .select(F.explode(pairs).alias("_p"))
        .select(F.col("_p.0").alias("first"), F.col("_p.1").alias("second"))
    )
    return top_n_by_count(count_by(bigrams, "first", "second"), ["first", "second"], n)


def approx_distinct_words(spark: SparkSession, tables_dir: str, buckets: int = 256) -> DataFrame:
    """Exact token count and an estimate of distinct words: HyperLogLog++ sketches over 256 hash
    buckets, summed (about 0.3% standard error)."""
    from loglens.operators.ranking import approx_distinct_by

    est = approx_distinct_by(tokens(_books(spark, tables_dir)), [], "word", buckets=buckets, name="words")
    return est.select(F.col("n").alias("tokens"), "words")


def book_vocabulary_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary overlap of every pair of books of the corpus (see :func:`vocabulary_overlap`)."""
    return vocabulary_overlap(_books(spark, tables_dir))


def vocabulary_overlap(books: DataFrame) -> DataFrame:
    """Shared non-empty words and Jaccard similarity of the word sets of every pair of books.

    Books are dealt into blocks, and every pair of blocks is compared for one slice of the words at
    a time; the counts of the slices are then summed per pair. Words are compared by their 64-bit
    hashes. Every book also carries the empty word, which is otherwise excluded: it makes every
    pair appear, and the one that it adds to each pair is subtracted.
    """

    def shared_words(rows: pd.DataFrame) -> pd.DataFrame:
        """Words shared by the books of two blocks (or within one), among one slice of the words."""
        names, book = np.unique(rows["path"].to_numpy(dtype=object).astype(str), return_inverse=True)
        block = np.zeros(len(names), np.int64)
        block[book] = rows["block"].to_numpy()
        word = pd.factorize(rows["word"])[0]
        order = np.argsort(word, kind="stable")
        word, book = word[order], book[order]
        shared, chunk = np.zeros((len(names), len(names)), np.int64), 4096
        for start in range(0, int(word[-1]) + 1, chunk):
            a, b = np.searchsorted(word, [start, start + chunk])
            x = np.zeros((chunk, len(names)), np.float32)
            x[word[a:b] - start, book[a:b]] = 1.0
            shared += np.rint(x.T @ x).astype(np.int64)
        a, b = np.nonzero(np.triu(shared, 1))
        # Within a block, books are compared when the block meets itself.
        apart = (block[a] != block[b]) | (rows["low"].iloc[0] == rows["high"].iloc[0])
        a, b = a[apart], b[apart]
        return pd.DataFrame({"path_a": names[a], "path_b": names[b], "shared": shared[a, b]})

    vocab = materialize(tokens(books, keep_path=True).filter(F.col("word") != "").distinct())
    marker = materialize(books.select("path", F.lit("").alias("word")).distinct())
    blocks = max(1, -(-marker.count() // BOOKS_PER_BLOCK))
    hashed = F.xxhash64("word")
    rows = vocab.unionByName(marker).select(
        "path", hashed.alias("word"), F.pmod(hashed, F.lit(WORD_SLICES)).alias("slice"),
        F.pmod(F.xxhash64("path"), F.lit(blocks)).alias("block"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")).select(
        "path", "word", "slice", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    partial = rows.groupBy("low", "high", "slice").applyInPandas(shared_words, "path_a string, path_b string, shared bigint")
    shared = partial.groupBy("path_a", "path_b").agg((F.sum("shared") - 1).alias("shared"))
    sizes = vocab.groupBy("path").agg(F.count(F.lit(1)).alias("size"))
    all_sizes = marker.select("path").join(sizes, "path", "left").select("path", F.coalesce("size", F.lit(0)).alias("size"))
    a = all_sizes.select(F.col("path").alias("path_a"), F.col("size").alias("_sa"))
    b = all_sizes.select(F.col("path").alias("path_b"), F.col("size").alias("_sb"))
    union = F.col("_sa") + F.col("_sb") - F.col("shared")
    return shared.join(a, "path_a").join(b, "path_b").select(
        "path_a", "path_b", F.col("shared").cast("bigint").alias("shared"),
        F.when(union > 0, F.col("shared") / union).cast("double").alias("jaccard"))


def word_postings(books: DataFrame) -> DataFrame:
    """``word, path, n, line_nos``: where each word occurs, lines ascending; the empty word is left out. A row holds
    the lines of one book at most."""
    words = books.select("path", "line_no", F.explode(words_of(F.col("text"))).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("line_no")).alias("line_nos"))


def write_word_index(books: DataFrame, path: str, files: int | None = None) -> None:
    """Write the word index of ``books``, sorted by word over all files, so that the statistics in the files let a
    search skip all but a few of them. ``files`` is left to Spark by default."""
    by_word = [F.col("word"), F.col("path")]
    postings = word_postings(books)
    spread = postings.repartitionByRange(files, *by_word) if files else postings.repartitionByRange(*by_word)
    # Small row groups, so that little is read of the file that holds a word.
    spread.sortWithinPartitions(*by_word).write.option("parquet.block.size", 4 << 20).parquet(path)


def find_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """Books and lines with ``word``, written as in the index: lower case, letters only."""
    schema = "word string, path string, n bigint, line_nos array<bigint>"
    return spark.read.schema(schema).parquet(index_path).filter(F.col("word") == word)


def word_index(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Write the search index of the book corpus and return it."""
    index_path = index_path or new_work_dir(spark, "word_index")
    write_word_index(_books(spark, tables_dir), index_path)
    return spark.read.parquet(index_path)
