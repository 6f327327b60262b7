"""Staging: typed, cleaned views of the six raw marketplace tables.

Each function maps one all-text raw DataFrame to typed columns. They are narrow projections and
filters, so Catalyst fuses them into the scan stage and prunes unused raw columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import money, state_code, text, timestamp_seconds, trim_spaces, whole_int, ymd_date


def _has(c: str):
    return trim_spaces(c) != ""


def stage_rates(raw: DataFrame) -> DataFrame:
    """Rate rows with money parsed to doubles and dates parsed; rows without a plan ID dropped."""
    return raw.where(_has("PlanId")).select(
        whole_int("BusinessYear").alias("business_year"),
        state_code("StateCode").alias("state_code"),
        trim_spaces("IssuerId").alias("issuer_id"),
        trim_spaces("PlanId").alias("plan_id"),
        trim_spaces("RatingAreaId").alias("rating_area_id"),
        text("Tobacco").alias("tobacco_usage"),
        text("Age").alias("age"),
        ymd_date("RateEffectiveDate").alias("rate_effective_date"),
        ymd_date("RateExpirationDate").alias("rate_expiration_date"),
        money("IndividualRate").alias("individual_rate"),
        money("IndividualTobaccoRate").alias("individual_tobacco_rate"),
        money("Couple").alias("couple_rate"),
        money("PrimarySubscriberAndOneDependent").alias("primary_subscriber_one_dependent_rate"),
        money("PrimarySubscriberAndTwoDependents").alias("primary_subscriber_two_dependents_rate"),
        money("PrimarySubscriberAndThreeOrMoreDependents").alias("primary_subscriber_three_plus_dependents_rate"),
        trim_spaces("SourceName").alias("source_name"),
        timestamp_seconds("ImportDate").alias("import_date"),
    )


def stage_plans(raw: DataFrame) -> DataFrame:
    """Plan-variant rows with deductible and out-of-pocket amounts parsed; no blank plan IDs."""
    null_double = F.lit(None).cast("double")
    return raw.where(_has("PlanId")).select(
        whole_int("BusinessYear").alias("business_year"),
        state_code("StateCode").alias("state_code"),
        trim_spaces("IssuerId").alias("issuer_id"),
        text("IssuerMarketPlaceMarketingName").alias("issuer_name"),
        trim_spaces("PlanId").alias("plan_id"),
        text("StandardComponentId").alias("standard_component_id"),
        text("PlanMarketingName").alias("plan_name"),
        text("HIOSProductId").alias("hios_product_id"),
        text("NetworkId").alias("network_id"),
        text("ServiceAreaId").alias("service_area_id"),
        text("MarketCoverage").alias("market_coverage"),
        text("DentalOnlyPlan").alias("dental_only_plan"),
        text("PlanType").alias("plan_type"),
        text("MetalLevel").alias("metal_level"),
        money("TEHBDedInnTier1Individual").alias("medical_deductible_integrated"),
        money("MEHBDedInnTier1Individual").alias("medical_deductible_separate"),
        null_double.alias("drug_deductible_integrated"),
        money("DEHBDedInnTier1Individual").alias("drug_deductible_separate"),
        money("TEHBInnTier1IndividualMOOP").alias("medical_oop_max_integrated"),
        money("MEHBInnTier1IndividualMOOP").alias("medical_oop_max_separate"),
        null_double.alias("drug_oop_max_integrated"),
        money("DEHBInnTier1IndividualMOOP").alias("drug_oop_max_separate"),
    )


def stage_benefits(raw: DataFrame) -> DataFrame:
    """Benefit cost-sharing rows; copay and coinsurance stay text; limit quantity parsed as money."""
    return raw.where(_has("PlanId")).select(
        whole_int("BusinessYear").alias("business_year"),
        state_code("StateCode").alias("state_code"),
        trim_spaces("IssuerId").alias("issuer_id"),
        trim_spaces("PlanId").alias("plan_id"),
        text("StandardComponentId").alias("standard_component_id"),
        text("BenefitName").alias("benefit_name"),
        text("IsCovered").alias("is_covered"),
        text("IsEHB").alias("is_ehb"),
        text("QuantLimitOnSvc").alias("quant_limit_on_svc"),
        money("LimitQty").alias("limit_quantity"),
        text("LimitUnit").alias("limit_unit"),
        text("Exclusions").alias("exclusions"),
        text("Explanation").alias("explanation"),
        text("CopayInnTier1").alias("copay_inn_tier1"),
        text("CopayInnTier2").alias("copay_inn_tier2"),
        text("CopayOutofNet").alias("copay_out_of_net"),
        text("CoinsInnTier1").alias("coins_inn_tier1"),
        text("CoinsInnTier2").alias("coins_inn_tier2"),
        text("CoinsOutofNet").alias("coins_out_of_net"),
    )


def stage_service_areas(raw: DataFrame) -> DataFrame:
    """Service-area county rows; the raw County value (code or name) kept as county_name."""
    return raw.where(_has("ServiceAreaId")).select(
        whole_int("BusinessYear").alias("business_year"),
        state_code("StateCode").alias("state_code"),
        trim_spaces("IssuerId").alias("issuer_id"),
        trim_spaces("ServiceAreaId").alias("service_area_id"),
        text("ServiceAreaName").alias("service_area_name"),
        text("CoverEntireState").alias("covers_entire_state"),
        text("County").alias("county_name"),
        text("PartialCounty").alias("partial_county"),
        text("ZipCodes").alias("zip_codes"),
        text("PartialCountyJustification").alias("partial_county_justification"),
    )


# Raw crosswalk column -> staged name: the columns every consumer relies on first, then the
# remaining columns in file order.
CROSSWALK_COLUMNS = (
    ("PlanID_2025", "plan_id_2025"),
    ("IssuerID_2025", "issuer_id_2025"),
    ("MetalLevel_2025", "metal_level_2025"),
    ("FIPSCode", "fips_code"),
    ("ZipCode", "zip_code"),
    ("CrosswalkLevel", "crosswalk_level"),
    ("ReasonForCrosswalk", "reason_for_crosswalk"),
    ("PlanID_2026", "plan_id_2026"),
    ("IssuerID_2026", "issuer_id_2026"),
    ("MetalLevel_2026", "metal_level_2026"),
    ("DentalPlan", "dental_plan"),
    ("MultistatePlan_2025", "multistate_plan_2025"),
    ("ChildAdultOnly_2025", "child_adult_only_2025"),
    ("MultistatePlan_2026", "multistate_plan_2026"),
    ("ChildAdultOnly_2026", "child_adult_only_2026"),
    ("AgeOffPlanID_2026", "age_off_plan_id_2026"),
    ("IssuerID_AgeOff2026", "issuer_id_age_off_2026"),
    ("MultistatePlan_AgeOff2026", "multistate_plan_age_off_2026"),
    ("MetalLevel_AgeOff2026", "metal_level_age_off_2026"),
    ("ChildAdultOnly_AgeOff2026", "child_adult_only_age_off_2026"),
    ("ReasonForBronzeToSilverCrosswalk", "reason_for_bronze_to_silver_crosswalk"),
    ("SilverCSREligPlanID_2026", "silver_csr_elig_plan_id_2026"),
    ("SilverCSREligIssuerID_2026", "silver_csr_elig_issuer_id_2026"),
)


def stage_crosswalk(raw: DataFrame) -> DataFrame:
    """Prior-to-current plan crosswalk rows in snake case; rows without a prior plan ID dropped."""
    present = set(raw.columns)
    cols = [state_code("State").alias("state_code")]
    for src, dst in CROSSWALK_COLUMNS:
        cols.append((text(src) if src in present else F.lit(None).cast("string")).alias(dst))
    return raw.where(_has("PlanID_2025")).select(*cols)


RATED_VALUES = ("1", "2", "3", "4", "5")
RATING_COLUMNS = (
    ("OverallRatingValue", "overall"),
    ("MedicalCareRatingValue", "medical_care"),
    ("MemberExperienceRatingValue", "member_experience"),
    ("PlanAdministrationRatingValue", "plan_administration"),
)


def stage_quality(raw: DataFrame) -> DataFrame:
    """Quality ratings as text and whole-number integers, plus the overall rating status."""
    cols = [
        trim_spaces("IssuerId").alias("issuer_id"),
        state_code("State").alias("state_code"),
        text("PlanType").alias("plan_type"),
        text("ReportingUnitId").alias("reporting_unit_id"),
        trim_spaces("PlanId").alias("plan_id"),
    ]
    for src, name in RATING_COLUMNS:
        cols.append(text(src).alias(f"{name}_rating_value"))
        cols.append(whole_int(src).alias(f"{name}_rating_numeric"))
    overall = text("OverallRatingValue")
    status = (
        F.when(overall.isin(*RATED_VALUES), "rated")
        .when(overall == "NR - New-Ineligible for Scoring", "not_rated_new")
        .when(overall == "NR - Not Rated", "not_rated")
        .otherwise("unknown")
    )
    return raw.where(_has("PlanId")).select(*cols, status.alias("quality_rating_status"))


AGE_BANDS = (
    # label, lower age, upper age, sort order
    ("0-20", 0, 20, 1),
    ("21-29", 21, 29, 2),
    ("30-39", 30, 39, 3),
    ("40-49", 40, 49, 4),
    ("50-59", 50, 59, 5),
    ("60+", 60, None, 6),
    ("Family/Other", None, None, 99),
)


def age_band(age) -> F.Column:
    """Whole-number ages to bands; labels such as '0-14' or '64 and over' are 'Family/Other'."""
    n = whole_int(age)
    expr = None
    for label, lo, hi, _ in AGE_BANDS:
        if lo is None:
            continue
        cond = (n >= lo) if hi is None else n.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Family/Other")


def band_rates(rates: DataFrame) -> DataFrame:
    """Staged rates with an age band; rows without an individual rate dropped."""
    return rates.where(F.col("individual_rate").isNotNull()).withColumn("age_band", age_band(F.col("age")))


def _flag(c: str, yes: tuple, no: tuple):
    v = F.lower(trim_spaces(c))
    return F.when(v.isin(*yes), True).when(v.isin(*no), False)


def flag_benefits(benefits: DataFrame) -> DataFrame:
    """Staged benefits with three-valued coverage, EHB and quantity-limit flags; no NULL names."""
    return benefits.where(F.col("benefit_name").isNotNull()).select(
        "*",
        _flag("is_covered", ("yes", "true", "covered"), ("no", "false", "not covered")).alias("is_covered_flag"),
        _flag("is_ehb", ("yes", "true"), ("no", "false")).alias("is_ehb_flag"),
        _flag("quant_limit_on_svc", ("yes", "true"), ("no", "false")).alias("has_quantity_limit_flag"),
    )
