"""Small aggregate and ranking building blocks shared by the report queries.

* ``top_k`` is ``orderBy().limit()``, which Spark plans as ``TakeOrderedAndProject``: every task keeps
  its own best k rows and only those k × tasks rows meet in the final merge. Callers pass a total
  order (ties broken by the remaining group keys) so a limit is repeatable.
* ``median``/``quantiles`` are exact. Spark's percentile aggregate keeps one count per distinct value
  and merges partial maps from every task, so memory per group is bounded by the group's distinct
  values (whole hours, cent amounts), not its row count, and a hot group is pre-combined map-side.
* ``rate`` is a guarded ratio (NULL instead of a division-by-zero error).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(k)


def median(c: str | Column) -> Column:
    """Exact median; the mean of the two middle values for an even count."""
    return F.percentile(c, 0.5)


def quantile(c: str | Column, q: float) -> Column:
    """Exact quantile linearly interpolated at position q × (n - 1)."""
    return F.percentile(c, q)


def share(flag: Column) -> Column:
    """Share of rows where ``flag`` is true; false and NULL count as not."""
    return F.avg(F.when(flag, 1.0).otherwise(0.0))


def count_when(flag: Column) -> Column:
    return F.count_if(F.coalesce(flag, F.lit(False)))


def rate(num: str | Column, den: str | Column) -> Column:
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_away(c: Column, digits: int = 1) -> Column:
    """Round half away from zero on the decimal value (Spark's HALF_UP rounding)."""
    return F.round(c, digits)


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()
