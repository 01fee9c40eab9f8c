"""Text output in the key/value line form: a JSON key, a tab, a JSON value.

The value is a JSON scalar for one value column and a JSON array for several. Encoding runs on
Spark's own JSON writer (``to_json`` over a variant), so it is vectorised and escapes correctly;
non-ASCII text is written as UTF-8 and reads back to the same code points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _json(c: Column) -> Column:
    return F.to_json(c.cast("variant"))


def kv_lines(df: DataFrame, key: str | Column, values: Sequence[str]) -> DataFrame:
    """One ``line`` per row: JSON key, tab, JSON value (scalar, or array for several values)."""
    key_col = F.col(key) if isinstance(key, str) else key
    if len(values) == 1:
        value = _json(F.col(values[0]))
    else:
        value = F.to_json(F.array(*[F.col(v).cast("variant") for v in values]).cast("variant"))
    return df.select(F.concat_ws("\t", _json(key_col), value).alias("line"))


def write_kv_text(df: DataFrame, path: str, key: str | Column, values: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``df`` as key/value text lines into the folder ``path``."""
    kv_lines(df, key, values).write.mode(mode).text(path)


def read_kv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read key/value text lines back as ``line`` strings."""
    return spark.read.text(path).select(F.col("value").alias("line"))
