"""Staged views and dimensions on made-up dirty rows, with the cleaned values written out."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from tessera.plans.marketplace import build

from small_market import BENEFIT_COLS
from test_warehouse_rules import AREA_COLS, CROSSWALK_COLS, PLAN_COLS, QUALITY_COLS, RATE_COLS, row, text_schema

HARD_SPACE = "\u00a0"


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture()
def root(tables):
    rate = dict(BusinessYear=" 2026 ", StateCode=" tx", IssuerId="1 ", PlanId=f"{HARD_SPACE}P1 ", RatingAreaId="Rating Area 1 ", Tobacco=" ", Age=" 25",
                RateEffectiveDate="2026/01/01", RateExpirationDate="12/31/2026", IndividualRate="$1,234.50", IndividualTobaccoRate="see brochure",
                Couple="$10 after 2 visits", SourceName=" f ", ImportDate="2026-01-05 10:00:00")
    plan = dict(BusinessYear="2026.5", StateCode="tx", IssuerId="1", IssuerMarketPlaceMarketingName=" Acme ", PlanId="P1-01", StandardComponentId="", PlanMarketingName="Best",
                MetalLevel=" Silver ", TEHBDedInnTier1Individual="Not Applicable", MEHBDedInnTier1Individual="$0", DEHBInnTier1IndividualMOOP="1,500")
    benefit = dict(BusinessYear="2026", StateCode="tx", IssuerId="1", PlanId="P1-01", BenefitName=" Primary Care Visit ", IsCovered="COVERED", IsEHB="maybe",
                   QuantLimitOnSvc="No", LimitQty="4 visits", CopayInnTier1=" $5 ")
    return tables({
        "plan_rates": ([row(RATE_COLS, **rate), row(RATE_COLS, **rate), row(RATE_COLS, **rate | {"Age": "64 and over", "IndividualRate": "N/A"}), row(RATE_COLS, PlanId=" ")], text_schema(RATE_COLS)),
        "plan_attributes": ([
            row(PLAN_COLS, **plan), row(PLAN_COLS, **plan | {"PlanId": ""}),
            row(PLAN_COLS, BusinessYear="2026", StateCode="TX", IssuerId="1", IssuerMarketPlaceMarketingName="Acme", PlanId="P2-01", StandardComponentId="P2", MetalLevel="Gold"),
            row(PLAN_COLS, BusinessYear="2026", StateCode="TX", IssuerId="1", IssuerMarketPlaceMarketingName="Zenith", PlanId="P3-01", StandardComponentId="P3"),
            row(PLAN_COLS, BusinessYear="2026", StateCode="TX", IssuerId="2", PlanId="P4-01", StandardComponentId="P4", MetalLevel="gold"),
        ], text_schema(PLAN_COLS)),
        "benefit_cost_sharing": ([
            row(BENEFIT_COLS, **benefit), row(BENEFIT_COLS, **benefit | {"BenefitName": " ", "IsCovered": "Yes"}),
            row(BENEFIT_COLS, **benefit | {"BenefitName": "Specialist, Generic", "IsCovered": "Not Covered", "IsEHB": " TRUE", "QuantLimitOnSvc": None}),
            row(BENEFIT_COLS, **benefit | {"PlanId": None}),
        ], text_schema(BENEFIT_COLS)),
        "service_area_counties": ([row(AREA_COLS, BusinessYear="x", StateCode="tx ", IssuerId="1", ServiceAreaId=" S1", County=" Polk ", PartialCounty=""), row(AREA_COLS, County="Polk")], text_schema(AREA_COLS)),
        "plan_crosswalk": ([row(CROSSWALK_COLS, State="tx", PlanID_2025=" P0", PlanID_2026="", FIPSCode="48001 ", DentalPlan="No"), row(CROSSWALK_COLS, PlanID_2026="P1")], text_schema(CROSSWALK_COLS)),
        "quality_ratings": ([row(QUALITY_COLS, IssuerId="1", State="tx", PlanId=str(k), OverallRatingValue=v) for k, v in enumerate(
            [" 4 ", "3.5", "6", "NR - Not Rated", "NR - New-Ineligible for Scoring", "nr - not rated", None])] + [row(QUALITY_COLS, OverallRatingValue="5")], text_schema(QUALITY_COLS)),
    })


def found(frame, *names: str) -> list[tuple]:
    return sorted((tuple(r) for r in frame.select(*names).collect()), key=str)


def test_rates(spark, root):
    names = ("business_year", "state_code", "issuer_id", "plan_id", "rating_area_id", "tobacco_usage", "age", "rate_effective_date", "rate_expiration_date",
             "individual_rate", "individual_tobacco_rate", "couple_rate", "source_name", "import_date")
    start = (2026, "TX", "1", "P1", "Rating Area 1", None)
    end = (dt.date(2026, 1, 1), None), (None, 102.0, "f", dt.datetime(2026, 1, 5, 10))
    full = (*start, "25", *end[0], 1234.5, *end[1])
    assert found(build.stage_rates(spark, root), *names) == [full, full, (*start, "64 and over", *end[0], None, *end[1])]
    assert found(build.band_rates(spark, root), "age", "age_band", "individual_rate") == [("25", "21-29", 1234.5)] * 2


def test_plans_and_their_dimensions(spark, root):
    names = ("business_year", "state_code", "issuer_name", "plan_id", "standard_component_id", "metal_level", "medical_deductible_integrated",
             "medical_deductible_separate", "drug_deductible_integrated", "drug_oop_max_separate")
    staged = found(build.stage_plans(spark, root), *names)
    assert len(staged) == 4 and (None, "TX", "Acme", "P1-01", None, "Silver", None, 0.0, None, 1500.0) in staged
    issuers = found(build.dim_issuer(spark, root).where("business_year = 2026"), "issuer_key", "issuer_id", "issuer_name")
    assert issuers == sorted([(md5("2026|TX|1"), "1", "Zenith"), (md5("2026|TX|2"), "2", None)])
    levels = found(build.dim_metal_level(spark, root).where("metal_level <> 'Silver'"), "metal_level", "metal_sort_order", "metal_level_key")
    assert levels == [("Gold", 5, md5("Gold")), ("Unknown", 99, md5("Unknown")), ("gold", 99, md5("gold"))]
    plan = build.dim_plan(spark, root).where("plan_id = 'P3'").first()
    assert (plan.issuer_key, plan.metal_level, plan.metal_level_key, plan.plan_variant_count) == (md5("2026|TX|1"), "Unknown", md5("Unknown"), 1)


def test_benefits_and_their_dimension(spark, root):
    staged = found(build.stage_benefits(spark, root), "benefit_name", "is_covered", "is_ehb", "quant_limit_on_svc", "limit_quantity", "copay_inn_tier1")
    assert staged == sorted([
        ("Primary Care Visit", "COVERED", "maybe", "No", 4.0, "$5"), (None, "Yes", "maybe", "No", 4.0, "$5"),
        ("Specialist, Generic", "Not Covered", "TRUE", None, 4.0, "$5"),
    ], key=str)
    flags = found(build.flag_benefits(spark, root), "benefit_name", "is_covered_flag", "is_ehb_flag", "has_quantity_limit_flag")
    assert flags == [("Primary Care Visit", True, None, False), ("Specialist, Generic", False, True, None)]
    # the first rule that fits gives the category
    categories = found(build.dim_benefit(spark, root), "benefit_name", "benefit_category", "benefit_key")
    assert categories == [("Primary Care Visit", "Primary Care", md5("Primary Care Visit")), ("Specialist, Generic", "Specialist", md5("Specialist, Generic"))]


def test_areas_crosswalk_and_ratings(spark, root):
    areas = found(build.stage_service_areas(spark, root), "business_year", "state_code", "service_area_id", "county_name", "partial_county")
    assert areas == [(None, "TX", "S1", "Polk", None)]
    assert found(build.stage_crosswalk(spark, root), "state_code", "plan_id_2025", "plan_id_2026", "fips_code", "dental_plan") == [("TX", "P0", None, "48001", "No")]
    ratings = found(build.stage_quality(spark, root), "plan_id", "overall_rating_value", "overall_rating_numeric", "quality_rating_status")
    assert ratings == [
        ("0", "4", 4, "rated"), ("1", "3.5", None, "unknown"), ("2", "6", 6, "unknown"), ("3", "NR - Not Rated", None, "not_rated"),
        ("4", "NR - New-Ineligible for Scoring", None, "not_rated_new"), ("5", "nr - not rated", None, "unknown"), ("6", None, None, "unknown"),
    ]
