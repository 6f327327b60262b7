"""File manifests of a data root: what was read, byte for byte, and whether a later copy still matches.

A manifest lists every data file of the named tables with its path relative to the root, its size
and its SHA-256. Hashing is a ``binaryFile`` scan, so each file is read and hashed by one task and
the files of a table are spread over the cluster. One file must stay under the 2 GB limit of a
binary column, which holds for Parquet part files of any common writer setting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_COLUMNS = ("table_name", "relative_path", "size_bytes", "sha256")


def _table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    base = f"{name}.parquet"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{root.rstrip('/')}/{base}")
    )
    relative = F.regexp_extract("path", r"/(" + re.escape(base) + r"(?:/.*)?)$", 1)
    leaf = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.where(~leaf.startswith("_") & ~leaf.startswith(".")).select(
        F.lit(name).alias("table_name"),
        relative.alias("relative_path"),
        F.col("length").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def file_manifest(spark: SparkSession, root: str, tables: Sequence[str]) -> DataFrame:
    """Path relative to ``root``, size and SHA-256 of every data file of each table.

    Writer bookkeeping files (names starting with ``_`` or ``.``) are left out.
    """
    frames = [_table_files(spark, root, t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def verify_manifest(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Status of every expected file against a fresh manifest.

    The status is the first that applies of ``missing``, ``size-mismatch``, ``sha256-mismatch`` and
    ``ok``. Files present only in ``actual`` are ignored. Both sides are manifests, one row per
    file, so this is a single join on the relative path.
    """
    got = actual.select(
        "relative_path", F.col("size_bytes").alias("actual_size_bytes"), F.col("sha256").alias("actual_sha256")
    )
    joined = expected.join(got, "relative_path", "left")
    status = (
        F.when(F.col("actual_size_bytes").isNull(), "missing")
        .when(F.col("actual_size_bytes") != F.col("size_bytes"), "size-mismatch")
        .when(F.col("actual_sha256") != F.col("sha256"), "sha256-mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "table_name",
        "relative_path",
        F.col("size_bytes").alias("expected_size_bytes"),
        "actual_size_bytes",
        status.alias("status"),
    )
