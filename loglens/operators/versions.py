"""Results that a later run replaces as a whole, without deleting anything.

Every run writes into a folder of its own below the root and then appends one row to ``commits``. Readers follow the
last row, so they see the old result until the new one is complete, and a run that stopped half-way leaves
nothing behind that anyone reads. Older versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version bigint, folder string"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the last complete version below ``root``."""
    commits = read_if_there(spark, f"{root}/commits", COMMIT_SCHEMA)
    last = commits.orderBy(F.desc("version"), F.desc("folder")).first() if commits else None
    return (last.version, f"{root}/{last.folder}") if last else None


def replace_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``root``, then make it the current version; returns the folder."""
    current = current_version(spark, root)
    version = current[0] + 1 if current else 1
    folder = f"version={version:06d}-{uuid.uuid4().hex}"
    write(f"{root}/{folder}")
    spark.createDataFrame([(version, folder)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return f"{root}/{folder}"
