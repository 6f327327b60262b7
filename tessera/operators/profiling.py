"""Raw-table profiling: NULL rates, duplicate keys, key coverage and sample values.

Each profile reads a table once and fuses every column statistic into a single aggregation, then
turns the wide one-row result into long rows. Profiles of several tables are unioned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _c(df: DataFrame, name: str):
    return df[name]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, columns, true-NULL count and rate (blank strings are not NULL)."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(_c(df, c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
        )
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(cols)]
        )
        frames.append(
            wide.select(F.col("__rows"), F.inline(entries)).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("__rows").alias("row_count"),
                F.lit(len(cols)).alias("column_count"),
                "null_count",
                F.try_divide(F.col("null_count").cast("double"), F.col("__rows").cast("double")).alias("null_rate"),
            )
        )
    return _union(frames)


def profile_duplicates(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per table: key values seen more than once and the surplus rows, NULL equal to NULL.

    The count per key value is a partially aggregated group-by, so a value repeated across a third
    of the table is pre-counted in every task.
    """
    frames = []
    for name, df in tables.items():
        key = list(keys[name])
        per_key = df.groupBy(*[_c(df, k) for k in key]).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        frames.append(
            per_key.agg(
                F.count(F.lit(1)).alias("duplicate_groups"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(k) for k in key]).alias("key_columns"),
                "duplicate_groups",
                "duplicate_rows",
            )
        )
    return _union(frames)


def profile_key_coverage(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per table and key column: values with at least one non-whitespace character, and their rate."""
    frames = []
    for name, df in tables.items():
        key = list(keys[name])
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(_c(df, k).rlike(r"(?U)\S")).alias(f"__k{i}") for i, k in enumerate(key)],
        )
        entries = F.array(
            *[F.struct(F.lit(k).alias("column_name"), F.col(f"__k{i}").alias("non_blank")) for i, k in enumerate(key)]
        )
        frames.append(
            wide.select(F.col("__rows"), F.inline(entries)).select(
                F.lit(name).alias("table_name"),
                "column_name",
                "non_blank",
                F.try_divide(F.col("non_blank").cast("double"), F.col("__rows").cast("double")).alias("rate"),
            )
        )
    return _union(frames)


def _smallest(n: int):
    """Reduce a task's rows to the n smallest different values of each column."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[str]] = {}
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                different = {*found.get(name, ()), *column.unique().to_pylist()} - {None}
                found[name] = heapq.nsmallest(n, different)
        rows = [(name, value) for name, values in found.items() for value in values]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*rows)], ["column_name", "value"])

    return keep


def profile_samples(tables: Mapping[str, DataFrame], n_columns: int = 12, n_values: int = 5) -> DataFrame:
    """The smallest distinct non-NULL values (binary order) of each of the first columns of each table.

    Each task sends no more than ``n_values`` values of a column, however many different ones it reads.
    """
    frames = []
    for name, df in tables.items():
        texts = df.select(*(_c(df, c).cast("string").alias(c) for c in df.columns[:n_columns]))
        few = texts.mapInArrow(_smallest(n_values), "column_name string, value string").distinct()
        w = Window.partitionBy("column_name").orderBy(F.col("value").asc())
        frames.append(
            few.withColumn("value_rank", F.row_number().over(w))
            .where(F.col("value_rank") <= n_values)
            .select(F.lit(name).alias("table_name"), "column_name", "value_rank", "value")
        )
    return _union(frames)
