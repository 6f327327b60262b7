"""Warehouse build jobs: each reads a data root and returns one staged view or mart.

Every function takes ``(spark, root)`` and returns a lazy DataFrame with the published columns of
that table. They are the entry points a scheduler calls; the logic lives in ``staging`` and ``marts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.marketplace.warehouse import Marketplace


def stage_rates(spark: SparkSession, root: str) -> DataFrame:
    """Typed rate rows: trimmed text, money parsed to doubles, dates parsed; blank plan IDs dropped."""
    return Marketplace.read(spark, root).stage_rates


def stage_plans(spark: SparkSession, root: str) -> DataFrame:
    """Typed plan-variant rows with cleaned deductible and out-of-pocket amounts."""
    return Marketplace.read(spark, root).stage_plans


def stage_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Typed benefit cost-sharing rows with a parsed limit quantity."""
    return Marketplace.read(spark, root).stage_benefits


def stage_service_areas(spark: SparkSession, root: str) -> DataFrame:
    """Typed service-area county rows; the raw county value kept as county_name."""
    return Marketplace.read(spark, root).stage_service_areas


def stage_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Typed prior-to-current plan crosswalk rows in snake case."""
    return Marketplace.read(spark, root).stage_crosswalk


def stage_quality(spark: SparkSession, root: str) -> DataFrame:
    """Typed quality ratings with text and whole-number values and an overall rating status."""
    return Marketplace.read(spark, root).stage_quality


def band_rates(spark: SparkSession, root: str) -> DataFrame:
    """Staged rates with an age band; rows without an individual rate dropped."""
    return Marketplace.read(spark, root).band_rates.select(
        "plan_id", "rating_area_id", "tobacco_usage", "age", "age_band", "individual_rate"
    )


def flag_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Staged benefits with three-valued coverage, EHB and quantity-limit flags."""
    return Marketplace.read(spark, root).flag_benefits.select(
        "plan_id", "benefit_name", "is_covered_flag", "is_ehb_flag", "has_quantity_limit_flag", "limit_quantity"
    )


def conform_plans(spark: SparkSession, root: str) -> DataFrame:
    """Plan variants rolled up to one conformed plan per year, state, issuer and standard component."""
    return Marketplace.read(spark, root).plan_base.select(
        "business_year",
        "state_code",
        "issuer_id",
        "plan_id",
        "standard_component_id",
        "plan_variant_count",
        "issuer_name",
        "plan_name",
        "service_area_id",
        "plan_type",
        "metal_level",
        "medical_deductible_integrated",
        "medical_oop_max_integrated",
    )


def dim_issuer(spark: SparkSession, root: str) -> DataFrame:
    """Issuer dimension with hashed key and the largest marketing name."""
    return Marketplace.read(spark, root).dim_issuer


def dim_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan dimension at conformed-plan grain with plan, issuer and metal keys."""
    return Marketplace.read(spark, root).dim_plan.select(
        "plan_key",
        "issuer_key",
        "metal_level_key",
        "business_year",
        "state_code",
        "issuer_id",
        "plan_id",
        "plan_variant_count",
        "plan_type",
        "metal_level",
        "medical_deductible_integrated",
        "medical_oop_max_integrated",
    )


def dim_metal_level(spark: SparkSession, root: str) -> DataFrame:
    """Observed metal levels with a fixed sort order."""
    return Marketplace.read(spark, root).dim_metal_level


def dim_benefit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct benefit names with a category from ordered substring rules."""
    return Marketplace.read(spark, root).dim_benefit


def dim_age_band(spark: SparkSession, root: str) -> DataFrame:
    """The seven age bands."""
    return Marketplace.read(spark, root).dim_age_band


def dim_geography(spark: SparkSession, root: str) -> DataFrame:
    """Service-area counties and rating areas, counties resolved against the county lookup."""
    return Marketplace.read(spark, root).dim_geography


def dim_plan_history(spark: SparkSession, root: str) -> DataFrame:
    """Two-year continuity of each current plan plus discontinued prior plans."""
    return Marketplace.read(spark, root).dim_plan_history


def fact_premium(spark: SparkSession, root: str) -> DataFrame:
    """Premium fact: mean of each rate over the rate grain, with four foreign keys."""
    return Marketplace.read(spark, root).fact_premium


def fact_plan_availability(spark: SparkSession, root: str) -> DataFrame:
    """Which conformed plans are offered in which service-area counties."""
    return Marketplace.read(spark, root).fact_plan_availability


def fact_benefit_cost_sharing(spark: SparkSession, root: str) -> DataFrame:
    """Benefit cost-sharing fact at variant grain keyed to the conformed plan and benefit."""
    return Marketplace.read(spark, root).fact_benefit_cost_sharing.select(
        "benefit_cost_sharing_key",
        "plan_key",
        "issuer_key",
        "benefit_key",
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
        "copay_in_network_tier_1",
        "coinsurance_in_network_tier_1",
    )


def fact_plan_quality_rating(spark: SparkSession, root: str) -> DataFrame:
    """Quality ratings joined to plans; orphans kept and flagged."""
    return Marketplace.read(spark, root).fact_plan_quality_rating.select(
        "plan_quality_key",
        "plan_key",
        "issuer_key",
        "business_year",
        "state_code",
        "issuer_id",
        "plan_id",
        "metal_level",
        "overall_rating_value",
        "overall_rating_numeric",
        "quality_rating_status",
        "medical_deductible_integrated",
        "medical_oop_max_integrated",
        "joins_to_dim_plan",
    )
