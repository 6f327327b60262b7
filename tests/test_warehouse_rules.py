"""Cleaning rules, marts and data checks on small hand-built raw tables (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import cell_number, money, trim_spaces, whole_int, ymd_date
from tessera.plans import quality
from tessera.plans.marketplace import build
from tessera.plans.marketplace import queries as mq
from tessera.plans.marketplace.staging import age_band
from tessera.plans.requests import queries as rq
from tessera.plans.requests.warehouse import response_hours

RATE_COLS = [
    "BusinessYear", "StateCode", "IssuerId", "PlanId", "RatingAreaId", "Tobacco", "Age", "RateEffectiveDate",
    "RateExpirationDate", "IndividualRate", "IndividualTobaccoRate", "Couple", "PrimarySubscriberAndOneDependent",
    "PrimarySubscriberAndTwoDependents", "PrimarySubscriberAndThreeOrMoreDependents", "SourceName", "ImportDate",
]
PLAN_COLS = [
    "BusinessYear", "StateCode", "IssuerId", "IssuerMarketPlaceMarketingName", "PlanId", "StandardComponentId",
    "PlanMarketingName", "HIOSProductId", "NetworkId", "ServiceAreaId", "MarketCoverage", "DentalOnlyPlan", "PlanType",
    "MetalLevel", "TEHBDedInnTier1Individual", "MEHBDedInnTier1Individual", "DEHBDedInnTier1Individual",
    "TEHBInnTier1IndividualMOOP", "MEHBInnTier1IndividualMOOP", "DEHBInnTier1IndividualMOOP", "SourceName", "ImportDate",
]
AREA_COLS = [
    "BusinessYear", "StateCode", "IssuerId", "ServiceAreaId", "ServiceAreaName", "CoverEntireState", "County",
    "PartialCounty", "ZipCodes", "PartialCountyJustification", "SourceName", "ImportDate",
]
CROSSWALK_COLS = [
    "State", "DentalPlan", "PlanID_2025", "IssuerID_2025", "MultistatePlan_2025", "MetalLevel_2025",
    "ChildAdultOnly_2025", "FIPSCode", "ZipCode", "CrosswalkLevel", "ReasonForCrosswalk", "PlanID_2026",
    "IssuerID_2026", "MultistatePlan_2026", "MetalLevel_2026", "ChildAdultOnly_2026", "AgeOffPlanID_2026",
    "IssuerID_AgeOff2026", "MultistatePlan_AgeOff2026", "MetalLevel_AgeOff2026", "ChildAdultOnly_AgeOff2026",
    "ReasonForBronzeToSilverCrosswalk", "SilverCSREligPlanID_2026", "SilverCSREligIssuerID_2026",
]
QUALITY_COLS = [
    "IssuerId", "State", "PlanType", "ReportingUnitId", "PlanId", "OverallRatingValue", "MedicalCareRatingValue",
    "MemberExperienceRatingValue", "PlanAdministrationRatingValue",
]
COUNTY_COLS = ["state_code", "state_name", "state_fips", "county_fips", "full_fips", "county_name", "county_display_name"]
REQUEST_COLS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type", "descriptor", "status",
    "borough", "incident_zip", "incident_address", "open_data_channel_type",
]


def text_schema(cols):
    return ", ".join(f"`{c}` string" for c in cols)


def row(cols, **values):
    return tuple(values.get(c) for c in cols)


def values(spark, expr, inputs):
    df = spark.createDataFrame([(v,) for v in inputs], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_rule_glues_digits(spark):
    got = values(spark, money, ["$1,234.50", "$10 after 2 visits", "(5)", "N/A", "Not Applicable", "-3", None, "1.2.3"])
    assert got == [1234.5, 102.0, 5.0, None, None, -3.0, None, None]


def test_whole_numbers_and_age_bands(spark):
    assert values(spark, whole_int, ["15", " 7 ", "+7", "015", "3.5", "4.0", "0-14", "", None]) == [
        15, 7, 7, 15, None, None, None, None, None
    ]
    bands = values(spark, age_band, ["0", "20", "21", "39", "59", "60", "64", "0-14", "64 and over", "Family Option"])
    assert bands == ["0-20", "0-20", "21-29", "30-39", "50-59", "60+", "60+"] + ["Family/Other"] * 3


def test_dates_and_trimming(spark):
    got = values(spark, ymd_date, ["2026-01-02", "2026/01/02", "1/1/2026", "2026", "2026-02-30", "2026-01/02"])
    assert got == [dt.date(2026, 1, 2), dt.date(2026, 1, 2), None, None, None, None]
    assert values(spark, trim_spaces, ["  TX  ", "\tTX\t"]) == ["TX", "\tTX\t"]


def test_cell_numbers(spark):
    got = values(spark, cell_number, ["$1,234.50", "12%", " 7 ", "abc", None, "1e3", "1d"])
    assert got == [1234.5, 0.12, 7.0, None, None, 1000.0, None]


def test_response_hours_count_hour_boundaries(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 1, 1, 11, 1)),
            (dt.datetime(2024, 1, 1, 10, 1), dt.datetime(2024, 1, 1, 10, 59)),
            (dt.datetime(2024, 1, 1, 11, 0), dt.datetime(2024, 1, 1, 10, 0)),
            (dt.datetime(2024, 1, 1, 10, 0), None),
        ],
        "c timestamp_ntz, d timestamp_ntz",
    )
    assert [r[0] for r in df.select(response_hours(F.col("c"), F.col("d"))).collect()] == [1, 0, None, None]


def market_tables(tables, rates=(), plans=(), areas=(), crosswalk=(), quality_rows=(), counties=()):
    return tables(
        {
            "plan_rates": (list(rates), text_schema(RATE_COLS)),
            "plan_attributes": (list(plans), text_schema(PLAN_COLS)),
            "benefit_cost_sharing": ([], "BusinessYear string, StateCode string, IssuerId string, PlanId string, StandardComponentId string, BenefitName string, IsCovered string, IsEHB string, QuantLimitOnSvc string, LimitQty string, LimitUnit string, Exclusions string, Explanation string, CopayInnTier1 string, CopayInnTier2 string, CopayOutofNet string, CoinsInnTier1 string, CoinsInnTier2 string, CoinsOutofNet string, SourceName string, ImportDate string"),
            "service_area_counties": (list(areas), text_schema(AREA_COLS)),
            "plan_crosswalk": (list(crosswalk), text_schema(CROSSWALK_COLS)),
            "quality_ratings": (list(quality_rows), text_schema(QUALITY_COLS)),
            "county_lookup": (list(counties), text_schema(COUNTY_COLS)),
        }
    )


def area(state, sa, county):
    return row(AREA_COLS, BusinessYear="2026", StateCode=state, IssuerId="1", ServiceAreaId=sa, County=county,
               CoverEntireState="No", ServiceAreaName=f"{sa} name", ZipCodes="1, 2")


def test_county_resolution(spark, tables):
    counties = [
        row(COUNTY_COLS, state_code="OH", state_name="Ohio", state_fips="39", county_fips="049", full_fips="39049",
            county_name="Franklin", county_display_name="Franklin County, OH"),
        row(COUNTY_COLS, state_code="OH", state_name="Ohio", state_fips="39", county_fips="061", full_fips="39061",
            county_name="Hamilton", county_display_name="Hamilton County, OH"),
        row(COUNTY_COLS, state_code="AZ", state_name="Arizona", state_fips="4", county_fips="11", full_fips="4011",
            county_name="Greenlee", county_display_name="Greenlee County, AZ"),
    ]
    areas = [area("OH", "OHS1", "39049"), area("OH", "OHS2", "049"), area("AZ", "AZS1", "04011"),
             area("az", "AZS2", " greenlee "), area("AZ", "AZS3", "Nowhere"), area("AZ", "AZS1", "04011")]
    root = market_tables(tables, areas=areas, counties=counties)
    geo = {(r["state_code"], r["service_area_id"]): r for r in build.dim_geography(spark, root).collect()}
    assert len(geo) == 5
    assert geo[("OH", "OHS1")]["county_fips"] == "39049" and geo[("OH", "OHS2")]["county_fips"] == "39049"
    assert geo[("AZ", "AZS1")]["county_display_name"] == "Greenlee County, AZ"
    assert geo[("AZ", "AZS2")]["county_fips"] == "04011"
    assert geo[("AZ", "AZS3")]["county_fips"] is None and geo[("AZ", "AZS3")]["county_name"] == "Nowhere"
    assert geo[("OH", "OHS1")]["zip_codes"] == "1, 2"
    rate = mq.county_enrichment_rate(spark, root).collect()[0]
    assert (rate["county_geography_rows"], rate["enriched_county_rows"], rate["enrichment_rate_pct"]) == (5, 4, 80.0)


def plan(pid, std, metal, state="TX", issuer="1", name="Acme", sa="TXS1", ded="$1,000"):
    return row(PLAN_COLS, BusinessYear="2026", StateCode=state, IssuerId=issuer, IssuerMarketPlaceMarketingName=name,
               PlanId=pid, StandardComponentId=std, MetalLevel=metal, ServiceAreaId=sa,
               TEHBDedInnTier1Individual=ded, TEHBInnTier1IndividualMOOP="Not Applicable")


def rate(pid, amount, age="30", state="TX", issuer="1"):
    return row(RATE_COLS, BusinessYear="2026", StateCode=state, IssuerId=issuer, PlanId=pid, RatingAreaId="Rating Area 1",
               Tobacco="No Preference", Age=age, RateEffectiveDate="2026-01-01", RateExpirationDate="2026/12/31",
               IndividualRate=amount)


def test_conformed_plans_premiums_and_checks(spark, tables):
    plans = [
        plan("11111TX0010001-01", "11111TX0010001", "Silver", ded="$1,000"),
        plan("11111TX0010001-02", "11111TX0010001", None, ded="$2,500"),
        plan("11111TX0010002-01", None, "Gold"),
        plan(" ", "X", "Gold"),
    ]
    rates = [
        rate("11111TX0010001", "$300.00"), rate("11111TX0010001", "$301.00"), rate("11111TX0010001", "N/A"),
        rate("11111TX0010001", "-5", age="40"), rate("11111TX0010002-01", "500", age="0-14"),
        rate("11111TX0010001", "400", age="64 and over"), rate("", "100"),
    ]
    root = market_tables(tables, rates=rates, plans=plans)
    base = {r["plan_id"]: r for r in build.conform_plans(spark, root).collect()}
    assert set(base) == {"11111TX0010001", "11111TX0010002-01"}
    assert base["11111TX0010001"]["plan_variant_count"] == 2
    assert base["11111TX0010001"]["metal_level"] == "Silver"
    assert base["11111TX0010001"]["medical_deductible_integrated"] == 2500.0
    assert base["11111TX0010001"]["medical_oop_max_integrated"] is None
    fact = build.fact_premium(spark, root).collect()
    grain30 = [r for r in fact if r["age"] == "30"]
    assert len(grain30) == 1 and grain30[0]["monthly_premium"] == 300.5
    assert {r["age_band"] for r in fact} == {"30-39", "40-49", "Family/Other"}
    neg = quality.check_non_negative_premiums(spark, root).collect()
    assert [r["monthly_premium"] for r in neg] == [-5.0]
    gap = mq.gold_silver_gap(spark, root).collect()
    assert len(gap) == 1 and gap[0]["gold_silver_gap"] == pytest.approx(500 - (300.5 - 5 + 400) / 3)
    assert quality.check_accepted_metal_levels(spark, root).collect() == []
    keys = quality.check_unique_mart_keys(spark, root).collect()
    assert all(r["table_name"] != "dim_plan" for r in keys)


def xw(prior, target, state="TX", reason="Renewal"):
    return row(CROSSWALK_COLS, State=state, PlanID_2025=prior, IssuerID_2025="1", PlanID_2026=target,
               CrosswalkLevel="1", ReasonForCrosswalk=reason)


def test_plan_history_statuses(spark, tables):
    plans = [plan(f"11111TX00{i}0001-01", f"11111TX00{i}0001", "Silver") for i in range(1, 5)]
    crosswalk = [
        xw("11111TX0010001", "11111TX0010001"),
        xw("22222TX0090009", "11111TX0020001"),
        xw("33333TX0090009", "11111TX0020001"),
        xw("44444TX0090009", "00000TX0000000"),
        xw("44444TX0090009", "00000TX0000000", reason="Zeta"),
        xw("55555TX0090009", None),
    ]
    root = market_tables(tables, plans=plans, crosswalk=crosswalk)
    h = build.dim_plan_history(spark, root).collect()
    status = {(r["current_plan_id"] or r["previous_plan_id"]): r for r in h}
    assert status["11111TX0010001"]["continuity_status"] == "continuing_same_plan"
    assert status["11111TX0020001"]["continuity_status"] == "crosswalked_from_prior_plan"
    assert status["11111TX0020001"]["previous_plan_count"] == 2
    assert status["11111TX0030001"]["continuity_status"] == "new_or_not_in_crosswalk"
    disc = status["44444TX0090009"]
    assert disc["continuity_status"] == "discontinued_or_no_2026_crosswalk" and disc["plan_key"] is None
    assert disc["representative_reason_for_crosswalk"] == "Zeta"
    assert "55555TX0090009" not in status
    share = mq.new_plan_share(spark, root).collect()[0]
    assert (share["new_current_plans"], share["current_history_rows"]) == (2, 4)


def test_quality_fact_keeps_orphans(spark, tables):
    plans = [plan("11111TX0010001-01", "11111TX0010001", "Silver")]
    q = [
        row(QUALITY_COLS, IssuerId="1", State="tx", PlanId="11111TX0010001", OverallRatingValue="4"),
        row(QUALITY_COLS, IssuerId="1", State="TX", PlanId="99999TX0010001", OverallRatingValue="NR - Not Rated"),
        row(QUALITY_COLS, IssuerId="1", State="TX", PlanId="99999TX0010002", OverallRatingValue="3.5"),
    ]
    root = market_tables(tables, plans=plans, quality_rows=q)
    f = {r["plan_id"]: r for r in build.fact_plan_quality_rating(spark, root).collect()}
    assert f["11111TX0010001"]["joins_to_dim_plan"] is True and f["11111TX0010001"]["metal_level"] == "Silver"
    assert f["99999TX0010001"]["joins_to_dim_plan"] is False and f["99999TX0010001"]["quality_rating_status"] == "not_rated"
    assert f["99999TX0010002"]["overall_rating_numeric"] is None and f["99999TX0010002"]["quality_rating_status"] == "unknown"
    assert quality.check_quality_join_flags(spark, root).collect() == []


def request(key, created, closed, status="Closed", borough=" bronx ", complaint="Noise - Street", agency="NYPD"):
    return row(REQUEST_COLS, unique_key=key, created_date=created, closed_date=closed, agency=agency,
               agency_name="Police", complaint_type=complaint, status=status, borough=borough,
               open_data_channel_type="ONLINE")


def test_request_queries_on_edge_rows(spark, tables):
    rows = [
        request("1", "2024-01-01T10:59:00.000", "2024-01-01T11:01:00.000"),
        request("1", "2024-01-01T10:59:00.000", "2024-01-01T11:01:00.000"),
        request("2", "2024-03-01T10:00:00.000", "2024-03-01T09:00:00.000", status="Open"),
        request("3", "2024-03-05T10:00:00.000", None, status=None, borough=None, complaint="HEAT/HOT WATER"),
        request("4", "not a date", None, status="Open", borough="Unspecified"),
    ]
    root = tables({"service_requests": (rows, text_schema(REQUEST_COLS))})
    by_borough = {r["borough"]: r["request_count"] for r in rq.requests_by_borough(spark, root).collect()}
    assert by_borough == {"BRONX": 3, None: 1, "UNSPECIFIED": 1}
    months = sorted(rq.monthly_change(spark, root).collect(), key=lambda m: (m["month"] is None, m["month"] or 0))
    assert [(m["request_count"], m["mom_change"]) for m in months] == [(2, None), (2, 0), (1, None)]
    assert months[-1]["month"] is None
    share = {r["borough"]: r for r in rq.unresolved_share_by_borough(spark, root).collect()}
    assert (share["BRONX"]["unresolved_count"], share["BRONX"]["request_rows"]) == (1, 3)
    assert share[None]["unresolved_count"] == 0
    noise = {r["category"]: r for r in rq.noise_vs_heat_response(spark, root).collect()}
    assert noise == {"Noise": noise["Noise"]} and noise["Noise"]["median_response_hours"] == 1.0
    capita = {r["borough"]: r for r in rq.requests_per_capita(spark, root).collect()}
    assert set(capita) == {"BRONX"} and capita["BRONX"]["requests_per_1k"] == pytest.approx(3000 / 1472654)
