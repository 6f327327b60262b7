"""Marketplace questions answered over the marts.

Each function takes ``(spark, root)`` plus keyword thresholds and limits and returns a lazy
DataFrame. Joins are inner unless stated. Top-k limits use a total order (the measure, then the
remaining group keys, NULLs last) so the rows kept at a tie are always the same.

Scale notes: facts are joined to plan-grain dimensions by their own hashed keys; the dimensions
are orders of magnitude smaller than the facts, so adaptive execution broadcasts them once their
measured size is under the broadcast threshold and falls back to a shuffle join otherwise.
Premiums are reduced to plan grain before plan-level joins wherever the question allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.aggregates import asc, count_when, desc, median, quantile, rate, round_half_away, share, top_k
from tessera.plans.marketplace.measures import plan_premiums
from tessera.plans.marketplace.warehouse import Marketplace

NEW = "new_or_not_in_crosswalk"
DISCONTINUED = "discontinued_or_no_2026_crosswalk"
CROSSWALKED = "crosswalked_from_prior_plan"


def premiums_with_plan(m: Marketplace, *plan_cols: str) -> DataFrame:
    """Premium rows with the named plan attributes (inner join on plan_key)."""
    p = m.dim_plan.select(F.col("plan_key").alias("p_key"), *[F.col(c).alias(f"p_{c}") for c in plan_cols])
    f = m.fact_premium
    joined = f.join(p, f.plan_key == p.p_key)
    for c in plan_cols:
        joined = joined.withColumn(c if c not in f.columns else f"plan_{c}", F.col(f"p_{c}")).drop(f"p_{c}")
    return joined.drop("p_key")


def county_markets(m: Marketplace) -> DataFrame:
    """Availability rows of county geographies (inner join on geography_key)."""
    g = m.dim_geography.where(F.col("geography_type") == "service_area_county").select(
        F.col("geography_key").alias("g_key")
    )
    a = m.fact_plan_availability.select(
        "geography_key", "state_code", "county_name", "service_area_id", "plan_key", "issuer_key"
    )
    return a.join(g, a.geography_key == g.g_key)


def premium_by_state(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Mean monthly premium and premium rows per state; the k highest."""
    f = Marketplace.read(spark, root).fact_premium
    agg = f.groupBy("state_code").agg(
        F.avg("monthly_premium").alias("average_monthly_premium"), F.count(F.lit(1)).alias("premium_rows")
    )
    return top_k(agg, k, desc("average_monthly_premium"), asc("state_code"))


def silver_median_by_state(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Median Silver monthly premium and rows per state; the k highest."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level").where(F.col("metal_level") == "Silver")
    agg = rows.groupBy("state_code").agg(
        median("monthly_premium").alias("median_silver_premium"), F.count(F.lit(1)).alias("premium_rows")
    )
    return top_k(agg, k, desc("median_silver_premium"), asc("state_code"))


def premium_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly premium and rows per metal level."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    agg = rows.groupBy("metal_level").agg(
        F.avg("monthly_premium").alias("average_monthly_premium"), F.count(F.lit(1)).alias("premium_rows")
    )
    return agg.orderBy(desc("average_monthly_premium"), asc("metal_level"))


def premium_age_curve(spark: SparkSession, root: str, base_band: str = "21-29") -> DataFrame:
    """Mean monthly premium and rows per metal level and age band, and each band's ratio to ``base_band``.

    The ratio is the age-rating curve of a metal: what a band pays relative to young adults on the
    same metal (NULL when the metal has no ``base_band`` rows or their mean is zero). The group-by
    has at most a few dozen groups, so the per-metal window runs on the aggregated rows only.
    """
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    agg = rows.groupBy("metal_level", "age_band").agg(
        F.count(F.lit(1)).alias("premium_rows"), F.avg("monthly_premium").alias("average_monthly_premium")
    )
    base = F.max(F.when(F.col("age_band") == base_band, F.col("average_monthly_premium"))).over(
        Window.partitionBy("metal_level")
    )
    return agg.select("*", F.try_divide(F.col("average_monthly_premium"), base).alias("ratio_to_base_band"))


def issuers_by_state(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Distinct issuers offering plans per state; the k largest."""
    a = Marketplace.read(spark, root).fact_plan_availability
    agg = a.groupBy("state_code").agg(F.count_distinct("issuer_id").alias("issuer_count"))
    return top_k(agg, k, desc("issuer_count"), asc("state_code"))


def available_plans_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Distinct available plans per metal level."""
    m = Marketplace.read(spark, root)
    p = m.dim_plan.select(F.col("plan_key").alias("p_key"), "metal_level")
    a = m.fact_plan_availability.select("plan_key")
    agg = a.join(p, a.plan_key == p.p_key).groupBy("metal_level").agg(F.count_distinct("plan_key").alias("plan_count"))
    return agg.orderBy(desc("plan_count"), asc("metal_level"))


def quality_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quality rows per rating status."""
    q = Marketplace.read(spark, root).fact_plan_quality_rating
    return q.groupBy("quality_rating_status").agg(F.count(F.lit(1)).alias("quality_rows"))


def continuity_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """History rows and distinct current and previous plan IDs per state and continuity status."""
    h = Marketplace.read(spark, root).dim_plan_history
    return h.groupBy("state_code", "continuity_status").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_distinct("current_plan_id").alias("current_plan_ids"),
        F.count_distinct("previous_plan_id").alias("previous_plan_ids"),
    )


def issuer_non_continuity(spark: SparkSession, root: str, min_rows: int = 5, k: int = 20) -> DataFrame:
    """Share of new or discontinued history rows per state and issuer label."""
    m = Marketplace.read(spark, root)
    i = m.dim_issuer.select(F.col("issuer_key").alias("i_key"), "issuer_name")
    h = m.dim_plan_history
    joined = h.join(i, h.issuer_key == i.i_key, "left")
    label = F.coalesce(F.col("issuer_name"), F.col("current_issuer_id"), F.col("previous_issuer_id"))
    agg = (
        joined.groupBy("state_code", label.alias("issuer_label"))
        .agg(
            F.count_if(F.col("continuity_status").isin(NEW, DISCONTINUED)).alias("non_continuing_rows"),
            F.count(F.lit(1)).alias("total_history_rows"),
        )
        .where(F.col("total_history_rows") >= min_rows)
        .withColumn("non_continuity_rate", rate("non_continuing_rows", "total_history_rows"))
        .select("state_code", "issuer_label", "non_continuing_rows", "total_history_rows", "non_continuity_rate")
    )
    return top_k(
        agg, k, desc("non_continuity_rate"), desc("non_continuing_rows"), asc("state_code"), asc("issuer_label")
    )


def _market_counts(m: Marketplace) -> DataFrame:
    return (
        county_markets(m)
        .groupBy("state_code", "county_name", "service_area_id")
        .agg(F.count_distinct("issuer_key").alias("issuer_count"), F.count_distinct("plan_key").alias("plan_count"))
    )


def limited_choice_markets(spark: SparkSession, root: str, max_issuers: int = 1, k: int = 25) -> DataFrame:
    """County service-area markets with at most ``max_issuers`` issuers; the k with fewest plans."""
    agg = _market_counts(Marketplace.read(spark, root)).where(F.col("issuer_count") <= max_issuers)
    agg = agg.select("state_code", "county_name", "service_area_id", "issuer_count", "plan_count")
    return top_k(agg, k, asc("plan_count"), asc("state_code"), asc("county_name"), asc("service_area_id"))


def concentrated_markets(
    spark: SparkSession, root: str, min_plans: int = 10, max_issuers: int = 2, k: int = 20
) -> DataFrame:
    """County markets with many plans from few issuers, ranked by plans per issuer."""
    agg = (
        _market_counts(Marketplace.read(spark, root))
        .where((F.col("plan_count") >= min_plans) & (F.col("issuer_count") <= max_issuers))
        .withColumn("plans_per_issuer", rate("plan_count", "issuer_count"))
        .select("state_code", "county_name", "service_area_id", "plan_count", "issuer_count", "plans_per_issuer")
    )
    return top_k(
        agg,
        k,
        desc("plans_per_issuer"),
        desc("plan_count"),
        asc("state_code"),
        asc("county_name"),
        asc("service_area_id"),
    )


def premium_variation(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Mean, sample standard deviation, minimum and maximum premium per state; the k most variable."""
    f = Marketplace.read(spark, root).fact_premium
    p = F.col("monthly_premium")
    agg = f.groupBy("state_code").agg(
        F.avg(p).alias("average_monthly_premium"),
        F.stddev_samp(p).alias("premium_stddev"),
        F.min(p).alias("min_premium"),
        F.max(p).alias("max_premium"),
        F.count(F.lit(1)).alias("premium_rows"),
    )
    return top_k(agg, k, desc("premium_stddev"), asc("state_code"))


def coverage_spread(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per benefit category, the spread of coverage rates across metal levels."""
    m = Marketplace.read(spark, root)
    b = m.dim_benefit.select(F.col("benefit_key").alias("b_key"), "benefit_category")
    p = m.dim_plan.select(F.col("plan_key").alias("p_key"), "metal_level")
    f = m.fact_benefit_cost_sharing.select("benefit_key", "plan_key", "is_covered_flag")
    joined = f.join(b, f.benefit_key == b.b_key).join(p, f.plan_key == p.p_key)
    by_metal = joined.groupBy("benefit_category", "metal_level").agg(
        share(F.col("is_covered_flag")).alias("coverage_rate")
    )
    agg = by_metal.groupBy("benefit_category").agg(
        (F.max("coverage_rate") - F.min("coverage_rate")).alias("coverage_rate_spread"),
        F.min("coverage_rate").alias("lowest_coverage_rate"),
        F.max("coverage_rate").alias("highest_coverage_rate"),
    )
    return top_k(agg, k, desc("coverage_rate_spread"), asc("benefit_category"))


def premium_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rated plans and the mean of plan mean premiums per whole-number overall rating."""
    m = Marketplace.read(spark, root)
    q = m.fact_plan_quality_rating.where(F.col("overall_rating_numeric").isNotNull())
    joined = q.join(plan_premiums(m), "plan_key")
    agg = joined.groupBy("overall_rating_numeric").agg(
        F.count_distinct("plan_key").alias("plan_count"), F.avg("plan_average_premium").alias("average_plan_premium")
    )
    return agg.orderBy(asc("overall_rating_numeric"))


def coverage_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Coverage rate and benefit rows per benefit category."""
    m = Marketplace.read(spark, root)
    b = m.dim_benefit.select(F.col("benefit_key").alias("b_key"), "benefit_category")
    f = m.fact_benefit_cost_sharing
    agg = f.join(b, f.benefit_key == b.b_key).groupBy("benefit_category").agg(
        share(F.col("is_covered_flag")).alias("coverage_rate"), F.count(F.lit(1)).alias("benefit_rows")
    )
    return agg.orderBy(desc("coverage_rate"), asc("benefit_category"))


def _plan_amount_by(spark: SparkSession, root: str, amount: str, by: str, name: str) -> DataFrame:
    d = Marketplace.read(spark, root).dim_plan.where(F.col(amount).isNotNull())
    agg = d.groupBy(by).agg(F.avg(amount).alias(name), F.count(F.lit(1)).alias("plan_count"))
    return agg.orderBy(desc(name), asc(by))


def deductible_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Mean integrated medical deductible and plans per metal level (non-NULL amounts)."""
    return _plan_amount_by(spark, root, "medical_deductible_integrated", "metal_level", "average_deductible")


def oop_max_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Mean integrated out-of-pocket maximum and plans per metal level (non-NULL amounts)."""
    return _plan_amount_by(spark, root, "medical_oop_max_integrated", "metal_level", "average_oop_max")


def oop_max_by_plan_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean integrated out-of-pocket maximum and plans per plan type (non-NULL amounts)."""
    return _plan_amount_by(spark, root, "medical_oop_max_integrated", "plan_type", "average_oop_max")


def silver_median_by_issuer(spark: SparkSession, root: str, min_rows: int = 20, k: int = 20) -> DataFrame:
    """Median Silver premium per state and issuer name, for issuers with enough rows."""
    m = Marketplace.read(spark, root)
    rows = premiums_with_plan(m, "metal_level").where(F.col("metal_level") == "Silver")
    i = m.dim_issuer.select(F.col("issuer_key").alias("i_key"), "issuer_name")
    agg = (
        rows.join(i, rows.issuer_key == i.i_key)
        .groupBy("state_code", "issuer_name")
        .agg(median("monthly_premium").alias("median_silver_premium"), F.count(F.lit(1)).alias("premium_rows"))
        .where(F.col("premium_rows") >= min_rows)
    )
    return top_k(agg, k, desc("median_silver_premium"), asc("state_code"), asc("issuer_name"))


def single_issuer_counties(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the number of counties served by exactly one issuer."""
    a = Marketplace.read(spark, root).fact_plan_availability
    per_county = a.groupBy("state_code", "county_name").agg(F.count_distinct("issuer_id").alias("issuers"))
    return (
        per_county.where(F.col("issuers") == 1)
        .groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("single_issuer_counties"))
    )


def plans_by_issuer(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Distinct available plans per state and issuer name; the k largest."""
    m = Marketplace.read(spark, root)
    i = m.dim_issuer.select(F.col("issuer_key").alias("i_key"), "issuer_name")
    a = m.fact_plan_availability
    agg = (
        a.join(i, a.issuer_key == i.i_key)
        .groupBy("state_code", "issuer_name")
        .agg(F.count_distinct("plan_id").alias("plan_count"))
    )
    return top_k(agg, k, desc("plan_count"), asc("state_code"), asc("issuer_name"))


def plans_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct available plans per state."""
    a = Marketplace.read(spark, root).fact_plan_availability
    agg = a.groupBy("state_code").agg(F.count_distinct("plan_id").alias("plan_count"))
    return agg.orderBy(desc("plan_count"), asc("state_code"))


def silver_median_by_rating_area(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Median Silver monthly premium and rows per state and rating area; the k highest."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level").where(F.col("metal_level") == "Silver")
    agg = rows.groupBy("state_code", "rating_area_id").agg(
        median("monthly_premium").alias("median_silver_premium"), F.count(F.lit(1)).alias("premium_rows")
    )
    return top_k(agg, k, desc("median_silver_premium"), asc("state_code"), asc("rating_area_id"))


def gold_silver_gap(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Gold minus Silver mean premium in states having both; conditional means replace a self-join."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level").where(
        F.col("metal_level").isin("Gold", "Silver")
    )
    p = F.col("monthly_premium")
    metal = F.col("metal_level")
    agg = (
        rows.groupBy("state_code")
        .agg(
            F.avg(F.when(metal == "Gold", p)).alias("gold_average_premium"),
            F.avg(F.when(metal == "Silver", p)).alias("silver_average_premium"),
            F.count_if(metal == "Gold").alias("gold_rows"),
            F.count_if(metal == "Silver").alias("silver_rows"),
        )
        .where((F.col("gold_rows") > 0) & (F.col("silver_rows") > 0))
        .select(
            "state_code",
            "gold_average_premium",
            "silver_average_premium",
            (F.col("gold_average_premium") - F.col("silver_average_premium")).alias("gold_silver_gap"),
        )
    )
    return top_k(agg, k, desc("gold_silver_gap"), asc("state_code"))


def rated_premium_by_state(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Mean of plan mean premiums and distinct rated plans per state, 'rated' status only."""
    m = Marketplace.read(spark, root)
    q = m.fact_plan_quality_rating.where(F.col("quality_rating_status") == "rated")
    agg = (
        q.join(plan_premiums(m), "plan_key")
        .groupBy("state_code")
        .agg(F.avg("plan_average_premium").alias("average_plan_premium"), F.count_distinct("plan_key").alias("plan_count"))
    )
    return top_k(agg, k, desc("average_plan_premium"), asc("state_code"))


def lowest_coverage_issuers(spark: SparkSession, root: str, min_rows: int = 100, k: int = 20) -> DataFrame:
    """Coverage rate per state and issuer name with enough benefit rows; the k lowest."""
    m = Marketplace.read(spark, root)
    i = m.dim_issuer.select(F.col("issuer_key").alias("i_key"), "issuer_name")
    f = m.fact_benefit_cost_sharing
    agg = (
        f.join(i, f.issuer_key == i.i_key)
        .groupBy("state_code", "issuer_name")
        .agg(share(F.col("is_covered_flag")).alias("coverage_rate"), F.count(F.lit(1)).alias("benefit_rows"))
        .where(F.col("benefit_rows") >= min_rows)
    )
    return top_k(agg, k, asc("coverage_rate"), asc("state_code"), asc("issuer_name"))


def new_plan_share(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Share of current plans per state that are new or absent from the crosswalk."""
    h = Marketplace.read(spark, root).dim_plan_history
    agg = (
        h.groupBy("state_code")
        .agg(
            F.count_if(F.col("continuity_status") == NEW).alias("new_current_plans"),
            F.count_if(F.col("is_current")).alias("current_history_rows"),
        )
        .where(F.col("current_history_rows") > 0)
        .withColumn("new_plan_share", rate("new_current_plans", "current_history_rows"))
    )
    return top_k(agg, k, desc("new_plan_share"), asc("state_code"))


def premium_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile range of monthly premium per metal level (interpolated quantiles)."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    agg = rows.groupBy("metal_level").agg(
        quantile("monthly_premium", 0.25).alias("p25_premium"), quantile("monthly_premium", 0.75).alias("p75_premium")
    )
    return agg.select(
        "metal_level", (F.col("p75_premium") - F.col("p25_premium")).alias("premium_iqr"), "p25_premium", "p75_premium"
    )


def deductible_by_rating_status(spark: SparkSession, root: str) -> DataFrame:
    """Mean integrated medical deductible of rated plans per rating status (non-NULL amounts)."""
    q = Marketplace.read(spark, root).fact_plan_quality_rating.where(F.col("medical_deductible_integrated").isNotNull())
    agg = q.groupBy("quality_rating_status").agg(
        F.avg("medical_deductible_integrated").alias("average_deductible"), F.count(F.lit(1)).alias("quality_rows")
    )
    return agg.orderBy(desc("average_deductible"), asc("quality_rating_status"))


def crosswalk_reasons(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Crosswalk rows per non-NULL reason; the k most common."""
    x = Marketplace.read(spark, root).stage_crosswalk.where(F.col("reason_for_crosswalk").isNotNull())
    agg = x.groupBy("reason_for_crosswalk").agg(F.count(F.lit(1)).alias("crosswalk_rows"))
    return top_k(agg, k, desc("crosswalk_rows"), asc("reason_for_crosswalk"))


def quantity_limited_benefits(spark: SparkSession, root: str, min_rows: int = 100, k: int = 20) -> DataFrame:
    """Share of rows with a quantity limit per benefit name, for common benefits."""
    f = Marketplace.read(spark, root).fact_benefit_cost_sharing
    agg = (
        f.groupBy("benefit_name")
        .agg(share(F.col("has_quantity_limit_flag")).alias("quantity_limit_rate"), F.count(F.lit(1)).alias("benefit_rows"))
        .where(F.col("benefit_rows") >= min_rows)
    )
    return top_k(agg, k, desc("quantity_limit_rate"), desc("benefit_rows"), asc("benefit_name"))


def quality_vs_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per overall star rating: rated plans, mean of plan means and median of plan medians."""
    m = Marketplace.read(spark, root)
    q = m.fact_plan_quality_rating.where(F.col("plan_key").isNotNull()).select("plan_key", "overall_rating_numeric")
    joined = q.join(plan_premiums(m), "plan_key")
    return joined.groupBy("overall_rating_numeric").agg(
        F.count_distinct("plan_key").alias("plan_count"),
        F.avg("plan_average_premium").alias("average_plan_premium"),
        median("plan_median_premium").alias("median_plan_premium"),
    )


def metal_premium_vs_state(spark: SparkSession, root: str) -> DataFrame:
    """Each metal's mean premium in a state against the unweighted mean of the state's metal means.

    The window runs over the already aggregated (state, metal) rows, a handful per state.
    """
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    per_metal = rows.groupBy("state_code", "metal_level").agg(F.avg("monthly_premium").alias("metal_average_premium"))
    bench = F.avg("metal_average_premium").over(Window.partitionBy("state_code"))
    return per_metal.withColumn("state_benchmark", bench).withColumn(
        "difference_from_state", F.col("metal_average_premium") - F.col("state_benchmark")
    )


def premium_difference_by_metal(spark: SparkSession, root: str, benchmark: str = "state") -> DataFrame:
    """Metal mean premium minus a benchmark: the state mean ('state'), Silver ('silver') or all rows ('overall')."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    p = F.col("monthly_premium")
    if benchmark == "overall":
        per_metal = rows.groupBy("metal_level").agg(F.avg(p).alias("metal_average_premium"))
        overall = rows.agg(F.avg(p)).scalar()
        return per_metal.withColumn("benchmark_premium", overall).withColumn(
            "premium_difference", F.col("metal_average_premium") - F.col("benchmark_premium")
        )
    per = rows.groupBy("state_code", "metal_level").agg(
        F.avg(p).alias("metal_average_premium"),
        F.sum(p).alias("_sum"),
        F.count(p).alias("_n"),
        F.sum(F.when(F.col("metal_level") == "Silver", p)).alias("_silver_sum"),
        F.count(F.when(F.col("metal_level") == "Silver", p)).alias("_silver_n"),
    )
    w = Window.partitionBy("state_code")
    if benchmark == "silver":
        bench = F.sum("_silver_sum").over(w) / F.sum("_silver_n").over(w)
    else:
        bench = F.sum("_sum").over(w) / F.sum("_n").over(w)
    return per.select(
        "state_code",
        "metal_level",
        "metal_average_premium",
        bench.alias("benchmark_premium"),
        (F.col("metal_average_premium") - bench).alias("premium_difference"),
    )


def county_enrichment_rate(spark: SparkSession, root: str) -> DataFrame:
    """County geographies whose resolved display name differs from the raw county value."""
    g = Marketplace.read(spark, root).dim_geography.where(F.col("geography_type") == "service_area_county")
    enriched = F.col("county_display_name").isNotNull() & (F.col("county_display_name") != F.col("county_name"))
    agg = g.agg(F.count(F.lit(1)).alias("county_geography_rows"), count_when(enriched).alias("enriched_county_rows"))
    return agg.withColumn(
        "enrichment_rate_pct",
        round_half_away(rate(F.col("enriched_county_rows") * 100.0, "county_geography_rows"), 1),
    )


def plan_mix(spark: SparkSession, root: str) -> DataFrame:
    """Plans per metal level and their percent of all plans (window over the few metal rows)."""
    d = Marketplace.read(spark, root).dim_plan
    per = d.groupBy("metal_level").agg(F.count(F.lit(1)).alias("plan_count"))
    total = F.sum("plan_count").over(Window.partitionBy())
    return per.withColumn("plan_share_pct", round_half_away(rate(F.col("plan_count") * 100.0, total), 1))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Quality rows per overall rating value and status; stars first, then new, then the rest."""
    q = Marketplace.read(spark, root).fact_plan_quality_rating
    agg = q.groupBy("overall_rating_value", "quality_rating_status").agg(F.count(F.lit(1)).alias("quality_rows"))
    status_order = F.when(F.col("quality_rating_status") == "rated", 0).when(
        F.col("quality_rating_status") == "not_rated_new", 1
    ).otherwise(2)
    return agg.orderBy(status_order, asc("overall_rating_value"))


def issuer_churn(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Current, new and crosswalked plans per state and issuer; the k issuers with most current plans."""
    h = Marketplace.read(spark, root).dim_plan_history.where(F.col("is_current"))
    agg = h.groupBy("state_code", "current_issuer_id").agg(
        F.count_distinct("current_plan_id").alias("current_plan_count"),
        F.count_if(F.col("continuity_status") == NEW).alias("new_or_unmatched_plan_count"),
        F.count_if(F.col("continuity_status") == CROSSWALKED).alias("crosswalked_plan_count"),
    )
    return top_k(agg, k, desc("current_plan_count"), asc("state_code"), asc("current_issuer_id"))


def premium_benchmarks(spark: SparkSession, root: str, by: tuple[str, ...] = ("age_band", "metal_level")) -> DataFrame:
    """Mean monthly premium and rows per age band and metal level (or another premium slice)."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("premium_rows"), F.avg("monthly_premium").alias("average_monthly_premium")
    )


def partial_county_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Plans and issuers per state, county and partial-county flag."""
    a = Marketplace.read(spark, root).fact_plan_availability.where(F.col("county_name").isNotNull())
    return a.groupBy("state_code", "county_name", "partial_county").agg(
        F.count_distinct("plan_id").alias("plan_count"), F.count_distinct("issuer_id").alias("issuer_count")
    )


def second_lowest_silver(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and second-lowest Silver price of every rating area, age and effective date: the market's benchmark.

    A plan counts once per market, at its lowest premium there. The benchmark is NULL where only one plan is sold.
    """
    m = Marketplace.read(spark, root)
    market = ["business_year", "state_code", "rating_area_id", "age", "rate_effective_date"]
    silver = m.dim_plan.where(F.col("metal_level") == "Silver").select("plan_key")
    quotes = m.fact_premium.where(F.col("monthly_premium") > 0).join(silver, "plan_key", "left_semi")
    prices = quotes.groupBy(*market, "plan_key").agg(F.min("monthly_premium").alias("price"))
    place = F.row_number().over(Window.partitionBy(*market).orderBy("price", "plan_key"))
    return prices.withColumn("place", place).groupBy(*market).agg(
        F.count("*").alias("silver_plans"),
        F.min("price").alias("lowest_premium"),
        F.min(F.when(F.col("place") == 2, F.col("price"))).alias("benchmark_premium"),
    )


def tobacco_surcharge(spark: SparkSession, root: str) -> DataFrame:
    """Mean ratio of tobacco to standard premium per state and metal level, over rows that quote both."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    both = rows.where((F.col("monthly_premium") > 0) & (F.col("monthly_tobacco_premium") > 0))
    return both.groupBy("state_code", F.coalesce("metal_level", F.lit("Unknown")).alias("metal_level")).agg(
        F.count("*").alias("premium_rows"),
        F.avg(F.col("monthly_tobacco_premium") / F.col("monthly_premium")).alias("mean_tobacco_ratio"),
    )
