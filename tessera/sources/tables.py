"""Reading raw tables and writing job outputs.

A data root holds one Parquet dataset per table, ``<root>/<name>.parquet``. ``csv_texts`` reads delivered CSV files.
Outputs go to a fresh run folder and are never written over an existing path.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKETPLACE_TABLES = (
    "plan_rates",
    "plan_attributes",
    "benefit_cost_sharing",
    "service_area_counties",
    "plan_crosswalk",
    "quality_ratings",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data root, read lazily so filters and column pruning reach the scan."""
    return spark.read.parquet(table_path(root, name))


def output_root(spark: SparkSession, out: str | None, job: str) -> str:
    """A new, unique folder for one run of a job.

    With ``out`` given, the run folder is created beneath it; otherwise beneath the shared folder.
    """
    base = out or shared_folder(spark)
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table to a path that must not exist yet (never replaces earlier output)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def shared_base(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without that setting."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/tessera"


def shared_folder(spark: SparkSession) -> str:
    """A new folder in the shared one."""
    return f"{shared_base(spark)}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a frame to the shared folder, or a new path, and read it back, so later steps neither repeat nor lose its work."""
    spark = frame.sparkSession
    path = path or shared_folder(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
