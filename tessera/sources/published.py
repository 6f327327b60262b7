"""Tables that are replaced as a whole under a fixed name.

A build writes its tables into a new folder first and then adds one entry to the list of versions. Readers open the folder of the
latest entry, so they see the tables of one build, never a mix, and a build that fails leaves the former version in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import shared_base

_ENTRY = "published_at long, version string"


def published_folder(spark: SparkSession, name: str, out: str | None = None) -> str:
    """Where all versions of ``name`` lie: under ``out``, or else under the session's shared folder."""
    return f"{(out or shared_base(spark)).rstrip('/')}/published/{name}"


def new_version(folder: str) -> str:
    """A folder for the next version. It counts only once ``publish`` names it."""
    return f"{folder}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version`` the one that readers open. The entry becomes visible when its file is complete."""
    entry = spark.createDataFrame([(time.time_ns(), version.rsplit("/", 1)[-1])], _ENTRY)
    entry.coalesce(1).write.mode("append").json(f"{folder}/entries")


def latest_version(spark: SparkSession, folder: str) -> str:
    """The folder of the version published last."""
    try:
        last = spark.read.schema(_ENTRY).json(f"{folder}/entries").orderBy(F.desc("published_at"), "version").first()
    except AnalysisException:
        last = None
    if last is None:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return f"{folder}/versions/{last.version}"


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the latest version."""
    return spark.read.parquet(f"{latest_version(spark, folder)}/{table}.parquet")
