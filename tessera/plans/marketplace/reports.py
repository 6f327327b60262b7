"""Report and dashboard tables over the marketplace marts.

These are the tables a case-study report or a BI dashboard reads: warehouse totals, premium and
cost-exposure summaries by metal, geography rankings, plan continuity, quality coverage, and the
per-plan cost-sharing detail. Each function takes ``(spark, root)`` and returns a lazy DataFrame.

Scale notes: every aggregate groups a fact by low-cardinality keys (state, metal, county market),
so Spark combines partial aggregates map-side and shuffles one row per group and task. Distinct
counts over the availability fact are grouped by the market keys first; the only windows run over
already aggregated rows (a few per state or metal). Fact-to-dimension joins use the hashed keys,
and facts are reduced to plan or issuer grain before they meet each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.aggregates import asc, desc, median, top_k
from tessera.plans.marketplace.measures import plan_premiums
from tessera.plans.marketplace.queries import county_markets, premiums_with_plan
from tessera.plans.marketplace.warehouse import Marketplace
from tessera.plans.quality import load_audit

COUNTY = "service_area_county"
RATING_AREA = "rating_area"


def _kpi(name: str, df: DataFrame, value) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("kpi"), "value")


def warehouse_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals, one row per figure: raw rows loaded, plans, issuers, states and geographies.

    Each figure is its own one-row aggregate; the rows are stacked with a union (no cross join).
    """
    m = Marketplace.read(spark, root)
    geo = m.dim_geography.select("geography_type")
    one = F.count(F.lit(1))
    parts = [
        _kpi("raw_rows", load_audit(spark, root), F.sum("row_count")),
        _kpi("total_plans", m.dim_plan, one),
        _kpi("total_issuers", m.dim_issuer, one),
        _kpi("total_states", m.dim_plan, F.count_distinct("state_code")),
        _kpi("total_geographies", geo, one),
        _kpi("service_area_geographies", geo, F.count_if(F.col("geography_type") == COUNTY)),
        _kpi("rating_area_geographies", geo, F.count_if(F.col("geography_type") == RATING_AREA)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issuer_presence(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Issuers per state from the issuer dimension, and how many states have more than ``threshold``.

    The state count is a window over the per-state rows (one row per state).
    """
    d = Marketplace.read(spark, root).dim_issuer
    per = d.groupBy("state_code").agg(F.count_distinct("issuer_key").alias("issuer_count"))
    over = F.count_if(F.col("issuer_count") > threshold).over(Window.partitionBy())
    return per.withColumn("states_over_threshold", over).orderBy(desc("issuer_count"), asc("state_code"))


def premium_summary_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Premium rows, mean and exact median monthly premium per metal level; highest median first."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    agg = rows.groupBy("metal_level").agg(
        F.count(F.lit(1)).alias("premium_rows"),
        F.avg("monthly_premium").alias("average_monthly_premium"),
        median("monthly_premium").alias("median_monthly_premium"),
    )
    return agg.orderBy(desc("median_monthly_premium"), asc("metal_level"))


def cost_exposure_by_metal(spark: SparkSession, root: str) -> DataFrame:
    """Plans, mean integrated deductible and mean out-of-pocket maximum per metal level.

    Metal levels whose amounts are all NULL keep their row with NULL means and sort last.
    """
    d = Marketplace.read(spark, root).dim_plan
    agg = d.groupBy("metal_level").agg(
        F.count(F.lit(1)).alias("plan_count"),
        F.avg("medical_deductible_integrated").alias("average_deductible"),
        F.avg("medical_oop_max_integrated").alias("average_out_of_pocket_maximum"),
    )
    return agg.orderBy(desc("average_deductible"), asc("metal_level"))


def _geography_markets(m: Marketplace) -> DataFrame:
    """Plans and issuers per state, geography label and service area over county geographies.

    The label is the resolved county display name, else the raw county value, the service area or
    the rating area.
    """
    g = m.dim_geography.where(F.col("geography_type") == COUNTY).select(
        F.col("geography_key").alias("g_key"),
        F.col("state_code").alias("g_state"),
        F.col("service_area_id").alias("g_area"),
        F.coalesce("county_display_name", "county_name", "service_area_id", "rating_area_id").alias(
            "geography_label"
        ),
    )
    a = m.fact_plan_availability.select("geography_key", "plan_key", "issuer_key")
    joined = a.join(g, a.geography_key == g.g_key)
    return joined.groupBy(
        F.col("g_state").alias("state_code"), "geography_label", F.col("g_area").alias("service_area_id")
    ).agg(F.count_distinct("plan_key").alias("plan_count"), F.count_distinct("issuer_key").alias("issuer_count"))


def top_geographies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """County service-area markets with the most plans; the k largest."""
    agg = _geography_markets(Marketplace.read(spark, root))
    return top_k(
        agg, k, desc("plan_count"), desc("issuer_count"), asc("state_code"), asc("geography_label"),
        asc("service_area_id"),
    )


def low_competition_markets(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """County service-area markets served by exactly one issuer; the k with the most plans."""
    agg = _geography_markets(Marketplace.read(spark, root)).where(F.col("issuer_count") == 1)
    return top_k(agg, k, desc("plan_count"), asc("state_code"), asc("geography_label"), asc("service_area_id"))


def low_competition_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of county geographies (geography keys) served by exactly one issuer."""
    per_geo = county_markets(Marketplace.read(spark, root)).groupBy("geography_key").agg(
        F.count_distinct("issuer_key").alias("issuer_count")
    )
    return per_geo.agg(F.count_if(F.col("issuer_count") == 1).cast("bigint").alias("single_issuer_geographies"))


def continuity_summary(spark: SparkSession, root: str) -> DataFrame:
    """History rows and distinct current and prior plan IDs per continuity status; largest first."""
    h = Marketplace.read(spark, root).dim_plan_history
    agg = h.groupBy("continuity_status").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_distinct("current_plan_id").alias("current_plan_count"),
        F.count_distinct("previous_plan_id").alias("previous_plan_count"),
    )
    return agg.orderBy(desc("history_rows"), asc("continuity_status"))


def continuity_by_state(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """History rows per state and continuity status; the k largest."""
    h = Marketplace.read(spark, root).dim_plan_history
    agg = h.groupBy("state_code", "continuity_status").agg(F.count(F.lit(1)).alias("history_rows"))
    return top_k(agg, k, desc("history_rows"), asc("state_code"), asc("continuity_status"))


def quality_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Quality rows that do and do not join to the plan dimension."""
    q = Marketplace.read(spark, root).fact_plan_quality_rating
    agg = q.groupBy("joins_to_dim_plan").agg(F.count(F.lit(1)).alias("plan_quality_rows"))
    return agg.orderBy(F.col("joins_to_dim_plan").desc_nulls_last())


def premium_by_state_metal(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly premium and premium rows per state and metal level."""
    rows = premiums_with_plan(Marketplace.read(spark, root), "metal_level")
    agg = rows.groupBy("state_code", "metal_level").agg(
        F.avg("monthly_premium").alias("average_monthly_premium"), F.count(F.lit(1)).alias("premium_rows")
    )
    return agg.orderBy(asc("state_code"), desc("average_monthly_premium"), asc("metal_level"))


def unjoined_quality_rows(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The first k quality rows (by state, issuer and plan) that join to no plan in the plan dimension."""
    q = Marketplace.read(spark, root).fact_plan_quality_rating.where(~F.col("joins_to_dim_plan"))
    rows = q.select("state_code", "issuer_id", "plan_id", "quality_rating_status", "overall_rating_value")
    return top_k(
        rows, k, asc("state_code"), asc("issuer_id"), asc("plan_id"), asc("quality_rating_status"),
        asc("overall_rating_value"),
    )


def cost_sharing_detail(spark: SparkSession, root: str) -> DataFrame:
    """Copay and coinsurance fields per plan and benefit, for covered benefits."""
    rows = Marketplace.read(spark, root).flag_benefits
    return rows.where(F.col("is_covered_flag")).select(
        "state_code",
        "issuer_id",
        "plan_id",
        "benefit_name",
        F.col("copay_inn_tier1").alias("copay_in_network_tier_1"),
        F.col("copay_inn_tier2").alias("copay_in_network_tier_2"),
        F.col("copay_out_of_net").alias("copay_out_of_network"),
        F.col("coins_inn_tier1").alias("coinsurance_in_network_tier_1"),
        F.col("coins_inn_tier2").alias("coinsurance_in_network_tier_2"),
        F.col("coins_out_of_net").alias("coinsurance_out_of_network"),
    ).distinct()


def issuer_premium_position(spark: SparkSession, root: str) -> DataFrame:
    """Per state, issuer and metal level: plans offered against the mean monthly premium.

    Plans and premiums are each reduced to (issuer key, metal) before they meet, so the joins are
    between small aggregates; the issuer's state, ID and name come from the issuer dimension.
    """
    m = Marketplace.read(spark, root)
    plans = m.dim_plan.groupBy("issuer_key", "metal_level").agg(F.count(F.lit(1)).alias("plan_count"))
    prem = (
        premiums_with_plan(m, "metal_level")
        .groupBy("issuer_key", "metal_level")
        .agg(F.avg("monthly_premium").alias("average_monthly_premium"), F.count(F.lit(1)).alias("premium_rows"))
    )
    issuers = m.dim_issuer.select("issuer_key", "state_code", "issuer_id", "issuer_name")
    joined = plans.join(issuers, "issuer_key", "left").join(prem, ["issuer_key", "metal_level"], "left")
    return joined.select(
        "state_code", "issuer_id", "issuer_name", "metal_level", "plan_count", "average_monthly_premium", "premium_rows"
    )


def county_opportunity(spark: SparkSession, root: str) -> DataFrame:
    """Per state and county: plans, issuers and the median over Silver plans sold there of each plan's median premium.

    Premiums are filed per rating area and availability per county with no link between the two,
    so the county figure is the median of plan-level median premiums over the distinct Silver plans
    offered in the county, not a county price.
    """
    m = Marketplace.read(spark, root)
    g = m.dim_geography.where(F.col("geography_type") == COUNTY).select(
        F.col("geography_key").alias("g_key"),
        F.coalesce("county_display_name", "county_name").alias("county"),
    )
    a = m.fact_plan_availability.select("geography_key", "state_code", "plan_key", "issuer_key")
    offered = a.join(g, a.geography_key == g.g_key).select("state_code", "county", "plan_key", "issuer_key")
    counts = offered.groupBy("state_code", "county").agg(
        F.count_distinct("plan_key").alias("plan_count"), F.count_distinct("issuer_key").alias("issuer_count")
    )
    silver = m.dim_plan.where(F.col("metal_level") == "Silver").select(F.col("plan_key").alias("s_key"))
    medians = plan_premiums(m).select(F.col("plan_key").alias("m_key"), "plan_median_premium")
    pairs = offered.select("state_code", "county", "plan_key").distinct()
    priced = pairs.join(silver, pairs.plan_key == silver.s_key).join(medians, F.col("plan_key") == F.col("m_key"))
    silver_median = priced.groupBy("state_code", "county").agg(
        median("plan_median_premium").alias("median_silver_plan_premium")
    )
    # a county without any name is still a group: its key columns match null-safely
    sm = silver_median.select(
        F.col("state_code").alias("s_state"), F.col("county").alias("s_county"), "median_silver_plan_premium"
    )
    same = counts.state_code.eqNullSafe(sm.s_state) & counts.county.eqNullSafe(sm.s_county)
    out = counts.join(sm, same, "left").drop("s_state", "s_county")
    return out.orderBy(asc("state_code"), asc("county"))


def county_plan_issuer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plans and issuers per state, county display name, raw county value and FIPS, across service areas."""
    m = Marketplace.read(spark, root)
    g = m.dim_geography.where(F.col("geography_type") == COUNTY).select(
        F.col("geography_key").alias("g_key"),
        F.col("state_code").alias("g_state"),
        "county_display_name",
        F.col("county_name").alias("g_county"),
        "county_fips",
    )
    a = m.fact_plan_availability.select("geography_key", "plan_key", "issuer_key")
    joined = a.join(g, a.geography_key == g.g_key)
    agg = joined.groupBy(
        F.col("g_state").alias("state_code"), "county_display_name", F.col("g_county").alias("county_name"), "county_fips"
    ).agg(F.count_distinct("plan_key").alias("plan_count"), F.count_distinct("issuer_key").alias("issuer_count"))
    return agg.orderBy(asc("state_code"), asc("county_display_name"), asc("county_name"), asc("county_fips"))
