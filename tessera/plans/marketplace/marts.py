"""Star-schema marts of the marketplace warehouse: conformed plans, seven dimensions, four facts.

Keys are md5 hashes of their natural parts, so facts compute their own foreign keys and never
join a dimension just to look one up. All grains are plain ``groupBy``/``distinct`` with partial
(map-side) aggregation; the only lookup joins are against the fixed-size county table (broadcast)
and between plan-grain tables, whose join strategy adaptive execution picks from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import hashed_key, or_blank, trim_spaces
from tessera.plans.marketplace.staging import AGE_BANDS

PLAN_ATTRIBUTES = (
    "issuer_name",
    "plan_name",
    "hios_product_id",
    "network_id",
    "service_area_id",
    "market_coverage",
    "dental_only_plan",
    "plan_type",
    "metal_level",
    "medical_deductible_integrated",
    "medical_deductible_separate",
    "drug_deductible_integrated",
    "drug_deductible_separate",
    "medical_oop_max_integrated",
    "medical_oop_max_separate",
    "drug_oop_max_integrated",
    "drug_oop_max_separate",
)


def plan_key(year="business_year", state="state_code", plan="plan_id"):
    return hashed_key(year, state, plan)


def issuer_key(year="business_year", state="state_code", issuer="issuer_id"):
    return hashed_key(year, state, issuer)


def conform_plans(plans: DataFrame) -> DataFrame:
    """One conformed plan per (year, state, issuer, standard component or variant ID).

    Each attribute is the maximum of its column independently, so a row may mix variants.
    """
    conformed = F.coalesce(F.col("standard_component_id"), F.col("plan_id"))
    return (
        plans.withColumn("variant_id", F.col("plan_id"))
        .withColumn("plan_id", conformed)
        .groupBy("business_year", "state_code", "issuer_id", "plan_id")
        .agg(
            F.count_distinct("variant_id").alias("plan_variant_count"),
            *[F.max(c).alias(c) for c in PLAN_ATTRIBUTES],
        )
        .withColumn("standard_component_id", F.col("plan_id"))
    )


def dim_issuer(plan_base: DataFrame) -> DataFrame:
    """Issuer dimension: one row per year, state and issuer with the largest name."""
    return (
        plan_base.groupBy("business_year", "state_code", "issuer_id")
        .agg(F.max("issuer_name").alias("issuer_name"))
        .select(issuer_key().alias("issuer_key"), "business_year", "state_code", "issuer_id", "issuer_name")
    )


def dim_plan(plan_base: DataFrame) -> DataFrame:
    """Plan dimension at conformed grain with plan, issuer and metal-level keys."""
    metal = F.coalesce(F.col("metal_level"), F.lit("Unknown"))
    return plan_base.select(
        plan_key().alias("plan_key"),
        issuer_key().alias("issuer_key"),
        F.md5(metal).alias("metal_level_key"),
        "business_year",
        "state_code",
        "issuer_id",
        "plan_id",
        "standard_component_id",
        "plan_variant_count",
        *[metal.alias("metal_level") if c == "metal_level" else F.col(c) for c in PLAN_ATTRIBUTES],
    )


# Display order of the metal levels; any other observed level sorts as 99.
METAL_SORT_ORDER = (
    ("Catastrophic", 1),
    ("Bronze", 2),
    ("Expanded Bronze", 3),
    ("Silver", 4),
    ("Gold", 5),
    ("Platinum", 6),
    ("Low", 7),
    ("High", 8),
)


def dim_metal_level(plan_base: DataFrame) -> DataFrame:
    """Observed metal levels (NULL as 'Unknown') with a fixed sort order."""
    level = F.col("metal_level")
    order = None
    for name, rank in METAL_SORT_ORDER:
        order = F.when(level == name, rank) if order is None else order.when(level == name, rank)
    return (
        plan_base.select(F.coalesce(F.col("metal_level"), F.lit("Unknown")).alias("metal_level"))
        .distinct()
        .select(F.md5(level).alias("metal_level_key"), level, order.otherwise(99).alias("metal_sort_order"))
    )


# First matching substring of the lower-cased benefit name gives the category.
BENEFIT_CATEGORIES = (
    ("deductible", "Deductible"),
    ("maximum out of pocket", "Maximum Out of Pocket"),
    ("primary care", "Primary Care"),
    ("specialist", "Specialist"),
    ("generic", "Generic Drugs"),
    ("emergency", "Emergency"),
)


def benefit_category(name) -> F.Column:
    lowered = F.lower(name)
    expr = None
    for needle, label in BENEFIT_CATEGORIES:
        cond = lowered.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Other")


def dim_benefit(flagged: DataFrame) -> DataFrame:
    """Distinct benefit names with a category from ordered substring rules."""
    name = F.col("benefit_name")
    return (
        flagged.select(name)
        .where(name.isNotNull())
        .distinct()
        .select(F.md5(name).alias("benefit_key"), name, benefit_category(name).alias("benefit_category"))
    )


def dim_age_band(spark: SparkSession) -> DataFrame:
    """The seven age bands with bounds and sort order."""
    df = spark.createDataFrame(list(AGE_BANDS), "age_band string, lower_age int, upper_age int, sort_order int")
    return df.select(F.md5("age_band").alias("age_band_key"), "*")


def geography_key(year, state, service_area, county, rating_area, kind) -> F.Column:
    return hashed_key(year, state, or_blank(service_area), or_blank(county), or_blank(rating_area), kind)


def prepare_counties(counties: DataFrame) -> DataFrame:
    """County lookup with FIPS codes trimmed and zero-padded to 2, 3 and 5 digits."""
    return counties.select(
        trim_spaces("state_code").alias("lk_state_code"),
        "state_name",
        F.lpad(trim_spaces("state_fips"), 2, "0").alias("lk_state_fips"),
        F.lpad(trim_spaces("county_fips"), 3, "0").alias("lk_county_fips"),
        F.lpad(trim_spaces("full_fips"), 5, "0").alias("lk_full_fips"),
        F.col("county_name").alias("lk_county_name"),
        F.col("county_display_name").alias("lk_county_display_name"),
    )


def resolve_counties(geo: DataFrame, counties: DataFrame) -> DataFrame:
    """Look up each county geography in the county table of its state.

    A 4-5 digit value matches the full FIPS, 1-3 digits the county FIPS (both zero-padded), anything
    else the case-folded county name. The form of the value decides which of them the single join key holds.
    """
    lk = prepare_counties(counties)
    raw = trim_spaces(F.col("county_name"))
    # the form of the raw value says which code or name of the lookup it holds
    key = (
        F.when(raw.rlike(r"^[0-9]{4,5}$"), F.concat(F.lit("full "), F.lpad(raw, 5, "0")))
        .when(raw.rlike(r"^[0-9]{1,3}$"), F.concat(F.lit("county "), F.lpad(raw, 3, "0")))
        .otherwise(F.concat(F.lit("name "), F.lower("county_name")))
    )
    keys = F.array(
        F.concat(F.lit("full "), "lk_full_fips"),
        F.concat(F.lit("county "), "lk_county_fips"),
        F.concat(F.lit("name "), F.lower("lk_county_name")),
    )
    keyed = geo.withColumn("_key", F.when(F.col("geography_type") == "service_area_county", key))
    lk = lk.withColumn("_lk_key", F.explode(keys))
    joined = keyed.join(lk, (F.col("state_code") == F.col("lk_state_code")) & (F.col("_key") == F.col("_lk_key")), "left")
    return joined.select(
        *[F.col(c) for c in geo.columns],
        F.col("lk_full_fips").alias("county_fips"),
        F.col("lk_county_display_name").alias("county_display_name"),
        F.col("state_name"),
    )


def dim_geography(areas: DataFrame, rates: DataFrame, counties: DataFrame) -> DataFrame:
    """Service-area counties and rating areas as one geography dimension, counties resolved."""
    zips = F.expr("listagg(DISTINCT zip_codes, '; ') WITHIN GROUP (ORDER BY zip_codes)")
    county_rows = (
        areas.groupBy("business_year", "state_code", "service_area_id", "county_name")
        .agg(
            F.max("service_area_name").alias("service_area_name"),
            F.max("covers_entire_state").alias("covers_entire_state"),
            F.max("partial_county").alias("partial_county"),
            zips.alias("zip_codes"),
        )
        .select(
            "business_year",
            "state_code",
            "service_area_id",
            "service_area_name",
            "county_name",
            F.lit(None).cast("string").alias("rating_area_id"),
            "covers_entire_state",
            "partial_county",
            "zip_codes",
            F.lit("service_area_county").alias("geography_type"),
        )
    )
    none = F.lit(None).cast("string")
    rating_rows = (
        rates.select("business_year", "state_code", "rating_area_id")
        .distinct()
        .select(
            "business_year",
            "state_code",
            none.alias("service_area_id"),
            none.alias("service_area_name"),
            none.alias("county_name"),
            "rating_area_id",
            none.alias("covers_entire_state"),
            none.alias("partial_county"),
            none.alias("zip_codes"),
            F.lit("rating_area").alias("geography_type"),
        )
    )
    base = county_rows.unionByName(rating_rows)
    base = base.select(
        geography_key(
            "business_year", "state_code", "service_area_id", "county_name", "rating_area_id", "geography_type"
        ).alias("geography_key"),
        *base.columns,
    )
    return resolve_counties(base, counties)


DISCONTINUED_PREFIX = "00000"


def dim_plan_history(plans: DataFrame, crosswalk: DataFrame, current_year: int = 2026, prior_year: int = 2025):
    """Continuity of each current plan from the crosswalk, plus discontinued prior plans.

    The crosswalk has no plan year of its own, so pass the plans of one current year.
    """
    target = F.col("plan_id_2026")
    valid = crosswalk.where(target.isNotNull() & ~target.startswith(DISCONTINUED_PREFIX))
    by_target = valid.groupBy(F.col("state_code").alias("xw_state"), target.alias("xw_plan")).agg(
        F.min("plan_id_2025").alias("previous_plan_id"),
        F.min("issuer_id_2025").alias("previous_issuer_id"),
        F.count_distinct("plan_id_2025").alias("xw_count"),
        F.max(F.when(F.col("plan_id_2025") == target, 1).otherwise(0)).alias("same_id"),
        F.max("reason_for_crosswalk").alias("representative_reason_for_crosswalk"),
        F.max("crosswalk_level").alias("representative_crosswalk_level"),
    )
    joined = plans.join(
        by_target,
        (plans.state_code == by_target.xw_state) & (plans.plan_id == by_target.xw_plan),
        "left",
    )
    status = (
        F.when(F.col("xw_plan").isNull(), "new_or_not_in_crosswalk")
        .when(F.col("same_id") == 1, "continuing_same_plan")
        .otherwise("crosswalked_from_prior_plan")
    )
    current = joined.select(
        hashed_key(F.lit(str(current_year)), "state_code", "plan_id", F.lit("current")).alias("plan_history_key"),
        "plan_key",
        "issuer_key",
        F.lit(current_year).alias("effective_plan_year"),
        "previous_plan_id",
        F.col("plan_id").alias("current_plan_id"),
        "state_code",
        F.col("issuer_id").alias("current_issuer_id"),
        "previous_issuer_id",
        F.lit(True).alias("is_current"),
        status.alias("continuity_status"),
        F.coalesce(F.col("xw_count"), F.lit(0)).cast("bigint").alias("previous_plan_count"),
        "representative_reason_for_crosswalk",
        "representative_crosswalk_level",
    )
    none = F.lit(None).cast("string")
    discontinued = (
        crosswalk.where(target.startswith(DISCONTINUED_PREFIX))
        .groupBy("state_code", "plan_id_2025")
        .agg(
            F.min("issuer_id_2025").alias("previous_issuer_id"),
            F.max("reason_for_crosswalk").alias("representative_reason_for_crosswalk"),
            F.max("crosswalk_level").alias("representative_crosswalk_level"),
        )
        .select(
            hashed_key(F.lit(str(prior_year)), "state_code", "plan_id_2025", F.lit("discontinued")).alias(
                "plan_history_key"
            ),
            none.alias("plan_key"),
            none.alias("issuer_key"),
            F.lit(prior_year).alias("effective_plan_year"),
            F.col("plan_id_2025").alias("previous_plan_id"),
            none.alias("current_plan_id"),
            "state_code",
            none.alias("current_issuer_id"),
            "previous_issuer_id",
            F.lit(False).alias("is_current"),
            F.lit("discontinued_or_no_2026_crosswalk").alias("continuity_status"),
            F.lit(1).cast("bigint").alias("previous_plan_count"),
            "representative_reason_for_crosswalk",
            "representative_crosswalk_level",
        )
    )
    return current.unionByName(discontinued)


PREMIUM_GRAIN = (
    "business_year",
    "state_code",
    "issuer_id",
    "plan_id",
    "rating_area_id",
    "tobacco_usage",
    "age",
    "age_band",
    "rate_effective_date",
    "rate_expiration_date",
)
PREMIUM_MEASURES = (
    ("individual_rate", "monthly_premium"),
    ("individual_tobacco_rate", "monthly_tobacco_premium"),
    ("couple_rate", "couple_premium"),
    ("primary_subscriber_one_dependent_rate", "primary_subscriber_one_dependent_premium"),
    ("primary_subscriber_two_dependents_rate", "primary_subscriber_two_dependents_premium"),
    ("primary_subscriber_three_plus_dependents_rate", "primary_subscriber_three_plus_dependents_premium"),
)


def _dealt_out(rows: DataFrame, *grain: str) -> DataFrame:
    """The rows shuffled by a grain that hardly any of them share, before they are aggregated by it.

    Combining them where they are read would keep all rows of a large, well compressed file in one task's memory. The
    number of shuffle partitions is given, as adaptive execution would join them into fewer, larger ones.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *grain)


def fact_premium(banded: DataFrame) -> DataFrame:
    """Mean of each rate over the rate grain, with plan, issuer, age-band and geography keys."""
    agg = _dealt_out(banded, *PREMIUM_GRAIN).groupBy(*PREMIUM_GRAIN).agg(*[F.avg(s).alias(d) for s, d in PREMIUM_MEASURES])
    return agg.select(
        hashed_key(
            "business_year",
            "state_code",
            "issuer_id",
            "plan_id",
            "rating_area_id",
            or_blank("tobacco_usage"),
            or_blank("age"),
            or_blank("rate_effective_date"),
        ).alias("premium_key"),
        plan_key().alias("plan_key"),
        issuer_key().alias("issuer_key"),
        F.md5("age_band").alias("age_band_key"),
        geography_key("business_year", "state_code", F.lit(""), F.lit(""), "rating_area_id", F.lit("rating_area")).alias(
            "geography_key"
        ),
        *PREMIUM_GRAIN,
        *[d for _, d in PREMIUM_MEASURES],
    )


AVAILABILITY_AREA_COLUMNS = ("service_area_name", "county_name", "covers_entire_state", "partial_county", "zip_codes")


def fact_plan_availability(plans: DataFrame, areas: DataFrame) -> DataFrame:
    """Conformed plans to the service-area counties of their issuer's area; unmatched plans kept."""
    a = areas.select(
        F.col("business_year").alias("a_year"),
        F.col("state_code").alias("a_state"),
        F.col("issuer_id").alias("a_issuer"),
        F.col("service_area_id").alias("a_area"),
        *AVAILABILITY_AREA_COLUMNS,
    )
    p = plans.select("plan_key", "issuer_key", "business_year", "state_code", "issuer_id", "plan_id", "service_area_id")
    joined = p.join(
        a,
        (p.business_year == a.a_year)
        & (p.state_code == a.a_state)
        & (p.issuer_id == a.a_issuer)
        & (p.service_area_id == a.a_area),
        "left",
    )
    geo = F.when(
        F.col("a_area").isNotNull(),
        geography_key(
            "business_year", "state_code", "service_area_id", "county_name", F.lit(""), F.lit("service_area_county")
        ),
    )
    available = joined.select(
        hashed_key(
            "business_year", "state_code", "issuer_id", "plan_id", or_blank("service_area_id"), or_blank("county_name")
        ).alias("plan_availability_key"),
        "plan_key",
        "issuer_key",
        geo.alias("geography_key"),
        "business_year",
        "state_code",
        "issuer_id",
        "plan_id",
        "service_area_id",
        *AVAILABILITY_AREA_COLUMNS,
        F.lit(1).alias("plan_available_flag"),
    )
    return _dealt_out(available, *available.columns).distinct()


def fact_benefit_cost_sharing(flagged: DataFrame) -> DataFrame:
    """Benefit cost sharing at variant grain, exact repeats collapsed, keyed to the conformed plan."""
    rows = flagged.select(
        "business_year",
        "state_code",
        "issuer_id",
        "plan_id",
        "standard_component_id",
        "benefit_name",
        "is_covered_flag",
        "is_ehb_flag",
        "has_quantity_limit_flag",
        "limit_quantity",
        "limit_unit",
        "copay_inn_tier1",
        "coins_inn_tier1",
    )
    return _dealt_out(rows, *rows.columns).distinct().select(
        hashed_key(
            "business_year",
            "state_code",
            "issuer_id",
            "plan_id",
            "benefit_name",
            or_blank("copay_inn_tier1"),
            or_blank("coins_inn_tier1"),
        ).alias("benefit_cost_sharing_key"),
        plan_key(plan=F.coalesce(F.col("standard_component_id"), F.col("plan_id"))).alias("plan_key"),
        issuer_key().alias("issuer_key"),
        F.md5("benefit_name").alias("benefit_key"),
        "business_year",
        "state_code",
        "issuer_id",
        "plan_id",
        "standard_component_id",
        "benefit_name",
        "is_covered_flag",
        "is_ehb_flag",
        "has_quantity_limit_flag",
        "limit_quantity",
        "limit_unit",
        F.col("copay_inn_tier1").alias("copay_in_network_tier_1"),
        F.col("coins_inn_tier1").alias("coinsurance_in_network_tier_1"),
    )


def fact_plan_quality_rating(quality: DataFrame, plans: DataFrame, plan_year: int = 2026) -> DataFrame:
    """Quality ratings joined to plans on state and plan ID; orphans kept and flagged.

    The ratings file carries no year, so ``plans`` should hold the single rated plan year.
    """
    p = plans.select(
        F.col("state_code").alias("p_state"),
        F.col("plan_id").alias("p_plan"),
        "plan_key",
        F.col("issuer_key").alias("p_issuer_key"),
        "metal_level",
        "medical_deductible_integrated",
        "medical_oop_max_integrated",
    )
    joined = quality.join(p, (quality.state_code == p.p_state) & (quality.plan_id == p.p_plan), "left")
    year = F.lit(str(plan_year))
    rating_cols = [
        f"{name}_rating_{kind}"
        for name in ("overall", "medical_care", "member_experience", "plan_administration")
        for kind in ("value", "numeric")
    ]
    return joined.select(
        hashed_key(year, "state_code", "issuer_id", "plan_id").alias("plan_quality_key"),
        "plan_key",
        F.coalesce(F.col("p_issuer_key"), hashed_key(year, "state_code", "issuer_id")).alias("issuer_key"),
        F.lit(plan_year).alias("business_year"),
        "state_code",
        "issuer_id",
        "plan_type",
        "reporting_unit_id",
        "plan_id",
        "metal_level",
        *rating_cols,
        "quality_rating_status",
        "medical_deductible_integrated",
        "medical_oop_max_integrated",
        F.col("plan_key").isNotNull().alias("joins_to_dim_plan"),
    )
