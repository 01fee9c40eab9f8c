"""Token counts per document, for budgets and length limits, without building token ids."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bpe import count_table


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``<id_col>, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``n_tokens`` is what the ``tokenizers`` library gives for the whole text without begin, end or
    added special tokens; the string of a special token inside a text counts as that token. A null
    text counts as empty: no bytes, no tokens. Rows are independent: repeated rows and ids give
    repeated results, null ids are kept, other columns are ignored. One pass, no shuffle.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = count_table(vocabulary.value)
        for batch in batches:
            n = [sum(counts) for counts in table.values(t.as_py() for t in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    out = rows.mapInArrow(count, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
    return out.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a 1,024-token context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
