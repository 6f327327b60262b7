"""Reading the corpus tables; intermediate tables are stored as everywhere in the library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table, shared_folder, stored

__all__ = ["StoredSteps", "read", "stored", "stored_alone"]

#: Whether Spark deletes the shuffle files of a query as soon as the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def stored_alone(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Like ``stored``, and free the disk space of the shuffles at once: the stored table replaces them."""
    conf = frame.sparkSession.conf
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        return stored(frame, path)
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)


class StoredSteps:
    """Tables that steps of one job store for each other, emptied once no later step reads them."""

    def __init__(self) -> None:
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        """Like ``stored_alone``, for a table that ``free`` may empty."""
        path = shared_folder(frame.sparkSession)
        table = stored_alone(frame, path)
        self._paths[id(table)] = table, path
        return table

    def free(self, *tables: DataFrame) -> None:
        """Free the disk space of tables that this object stored. They can't be read any more."""
        for table in tables:
            _, path = self._paths.pop(id(table))
            # an empty table takes its place, which works on every file system that Spark can write to
            table.sparkSession.range(0).write.mode("overwrite").parquet(path)
