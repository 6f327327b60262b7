"""Declarative data tests as DataFrames of violations (an empty result means the test passes).

The semantics follow the common warehouse-testing conventions: NULL passes ``unique``,
``accepted_values`` and ``relationships``; NULL fails ``not_null``. Every check is a filter, a
group-by or an anti join, so it runs on facts of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, column: str, where: str | Column | None = None) -> DataFrame:
    """Rows whose column is NULL."""
    rows = df.where(where) if where is not None else df
    return rows.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str, where: str | Column | None = None) -> DataFrame:
    """Non-NULL values seen more than once, with their count.

    Hardly any values repeat, so they are dealt out before they are counted: counting them where they are read would
    keep all values of a large, well compressed file in one task's memory.
    """
    rows = df.where(where) if where is not None else df
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.where(F.col(column).isNotNull())
        .select(F.col(column).cast("string").alias("key_value"))
        .repartition(n, "key_value")
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values_violations(
    df: DataFrame, column: str, values: Sequence[str], where: str | Column | None = None
) -> DataFrame:
    """Non-NULL values outside the accepted list, with their row count."""
    rows = df.where(where) if where is not None else df
    c = F.col(column)
    return rows.where(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("rows"))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL foreign-key values with no parent row, with the child rows carrying each.

    Child keys are counted first (partial aggregation), so the anti join only sees distinct values.
    """
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("orphan_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(field).cast("string").alias("orphan_value")).distinct()
    return keys.join(parents, "orphan_value", "left_anti")


def negative_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below zero (zero and NULL pass)."""
    return df.where(F.col(column) < 0)


def missing_names(expected: DataFrame, present: DataFrame, column: str = "table_name") -> DataFrame:
    """Names in ``expected`` with no row in ``present``."""
    return expected.select(column).join(present.select(column), column, "left_anti")
