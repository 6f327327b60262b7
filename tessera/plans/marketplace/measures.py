"""Named measures over the star schema, sliced by any dimension.

Each measure set is an "explore": a fact table left-joined to the dimensions it may be sliced by,
plus named aggregate columns. ``by`` is a list of column names of the explore and ``where`` an
optional filter (SQL text or Column) applied before aggregation. Fact columns win when a name
appears in several tables. Left joins keep every fact row; a fact row that matches several rows of
a dimension counts once per match, as in the BI model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import count_when, median, rate
from tessera.plans.marketplace.warehouse import Marketplace


def explore(fact: DataFrame, *dims: tuple[DataFrame, str]) -> DataFrame:
    """Left-join each (dimension, key) to the fact; dimension columns already present are dropped."""
    out = fact
    for dim, key in dims:
        keep = [c for c in dim.columns if c not in out.columns]
        if not keep:
            continue
        d = dim.select(F.col(key).alias(f"__{key}"), *keep)
        out = out.join(d, out[key] == d[f"__{key}"], "left").drop(f"__{key}")
    return out


def _slice(df: DataFrame, by: Sequence[str], where: str | Column | None, *aggs: Column) -> DataFrame:
    if where is not None:
        df = df.where(where)
    return df.groupBy(*by).agg(*aggs)


def premium_explore(m: Marketplace) -> DataFrame:
    return explore(
        m.fact_premium,
        (m.dim_plan, "plan_key"),
        (m.dim_geography, "geography_key"),
        (m.dim_issuer, "issuer_key"),
    )


def availability_explore(m: Marketplace) -> DataFrame:
    return explore(
        m.fact_plan_availability,
        (m.dim_geography, "geography_key"),
        (m.dim_plan, "plan_key"),
        (m.dim_issuer, "issuer_key"),
    )


def benefit_explore(m: Marketplace) -> DataFrame:
    return explore(
        m.fact_benefit_cost_sharing,
        (m.dim_plan, "plan_key"),
        (m.dim_issuer, "issuer_key"),
        (m.dim_benefit, "benefit_key"),
    )


def quality_explore(m: Marketplace) -> DataFrame:
    return explore(m.fact_plan_quality_rating, (m.dim_plan, "plan_key"), (m.dim_issuer, "issuer_key"))


def history_explore(m: Marketplace) -> DataFrame:
    return explore(m.dim_plan_history, (m.dim_plan, "plan_key"), (m.dim_issuer, "issuer_key"))


def premium_measures(spark: SparkSession, root: str, by: Sequence[str] = ("state_code",), where=None) -> DataFrame:
    """Premium rows, mean, median and Silver-only median monthly premium by any dimension."""
    p = F.col("monthly_premium")
    return _slice(
        premium_explore(Marketplace.read(spark, root)),
        by,
        where,
        F.count(F.lit(1)).alias("premium_rows"),
        F.avg(p).alias("average_monthly_premium"),
        median(p).alias("median_monthly_premium"),
        median(F.when(F.col("metal_level") == "Silver", p)).alias("median_silver_premium"),
    )


def availability_measures(
    spark: SparkSession, root: str, by: Sequence[str] = ("state_code", "county_name"), where=None
) -> DataFrame:
    """Availability rows, distinct plans and distinct issuers by county or any other dimension."""
    return _slice(
        availability_explore(Marketplace.read(spark, root)),
        by,
        where,
        F.count(F.lit(1)).alias("availability_rows"),
        F.count_distinct("plan_key").alias("plan_count"),
        F.count_distinct("issuer_key").alias("issuer_count"),
    )


def plan_measures(spark: SparkSession, root: str, by: Sequence[str] = ("metal_level",), where=None) -> DataFrame:
    """Distinct plans and issuers, mean integrated medical deductible and out-of-pocket maximum."""
    m = Marketplace.read(spark, root)
    return _slice(
        explore(m.dim_plan, (m.dim_issuer, "issuer_key")),
        by,
        where,
        F.count_distinct("plan_key").alias("plan_count"),
        F.count_distinct("issuer_key").alias("issuer_count"),
        F.avg("medical_deductible_integrated").alias("average_deductible"),
        F.avg("medical_oop_max_integrated").alias("average_oop_max"),
    )


def benefit_measures(spark: SparkSession, root: str, by: Sequence[str] = ("benefit_category",), where=None) -> DataFrame:
    """Benefit rows, covered rows and coverage rate; a NULL coverage flag counts as not covered."""
    covered = count_when(F.col("is_covered_flag"))
    return _slice(
        benefit_explore(Marketplace.read(spark, root)),
        by,
        where,
        F.count(F.lit(1)).alias("benefit_rows"),
        covered.alias("covered_rows"),
        rate(covered, F.count(F.lit(1))).alias("benefit_coverage_rate"),
    )


CONTINUITY_STATUSES = {
    "continuing": "continuing_same_plan",
    "crosswalked": "crosswalked_from_prior_plan",
    "new": "new_or_not_in_crosswalk",
}


def history_measures(
    spark: SparkSession, root: str, by: Sequence[str] = ("continuity_status",), where=None
) -> DataFrame:
    """History rows and distinct current, continuing, crosswalked and new plan IDs."""
    cur = F.col("current_plan_id")
    status = F.col("continuity_status")
    return _slice(
        history_explore(Marketplace.read(spark, root)),
        by,
        where,
        F.count(F.lit(1)).alias("history_rows"),
        F.count_distinct(cur).alias("current_plan_count"),
        *[
            F.count_distinct(F.when(status == v, cur)).alias(f"{k}_plan_count")
            for k, v in CONTINUITY_STATUSES.items()
        ],
    )


RATING_NAMES = ("overall", "medical_care", "member_experience", "plan_administration")


def quality_measures(
    spark: SparkSession, root: str, by: Sequence[str] = ("quality_rating_status",), where=None
) -> DataFrame:
    """Quality rows, rated rows and the mean of each whole-number rating."""
    return _slice(
        quality_explore(Marketplace.read(spark, root)),
        by,
        where,
        F.count(F.lit(1)).alias("quality_rows"),
        F.count_if(F.col("quality_rating_status") == "rated").alias("rated_rows"),
        *[F.avg(f"{n}_rating_numeric").alias(f"avg_{n}_rating") for n in RATING_NAMES],
    )


def plan_premiums(m: Marketplace) -> DataFrame:
    """Premiums reduced to one row per plan key (mean and median) before any plan-level join."""
    return m.fact_premium.groupBy("plan_key").agg(
        F.avg("monthly_premium").alias("plan_average_premium"),
        median("monthly_premium").alias("plan_median_premium"),
    )


def plan_premium_measures(
    spark: SparkSession, root: str, by: Sequence[str] = ("overall_rating_numeric",), where=None
) -> DataFrame:
    """Quality rows joined to per-plan premiums: rated plans, mean of means, median of medians.

    Premiums are aggregated to plan grain first so the join cannot multiply premium rows.
    """
    m = Marketplace.read(spark, root)
    q = m.fact_plan_quality_rating.where(F.col("plan_key").isNotNull())
    joined = q.join(plan_premiums(m), "plan_key")
    return _slice(
        joined,
        by,
        where,
        F.count_distinct("plan_key").alias("plan_count"),
        F.avg("plan_average_premium").alias("average_plan_premium"),
        median("plan_median_premium").alias("median_plan_premium"),
    )


def dimension_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct county names among county geographies and distinct issuer keys."""
    m = Marketplace.read(spark, root)
    counties = m.dim_geography.agg(
        F.count_distinct(F.when(F.col("geography_type") == "service_area_county", F.col("county_name"))).alias(
            "county_count"
        )
    )
    issuers = m.dim_issuer.agg(F.count_distinct("issuer_key").alias("issuer_count"))
    return counties.select("county_count", issuers.scalar().alias("issuer_count"))
