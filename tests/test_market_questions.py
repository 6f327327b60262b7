"""Questions about a small made-up market and a few service requests, with answers worked out by hand from small_market.py."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import quality
from tessera.plans.marketplace import measures, queries, reports
from tessera.plans.marketplace.warehouse import Marketplace
from tessera.plans.requests import queries as requests

from small_market import request_table, tables_of_market

NEW, GONE, MOVED = "new_or_not_in_crosswalk", "discontinued_or_no_2026_crosswalk", "crosswalked_from_prior_plan"
# Thresholds and limits of the jobs are lowered to one row where they have any.
MARKET = {
    queries.available_plans_by_metal: [("Silver", 2), ("Bronze", 1), ("Gold", 1)],
    queries.concentrated_markets: [
        ("TX", "48001", "S1", 2, 1, 2.0), ("TX", "48003", "S1", 2, 1, 2.0), ("OK", None, "S3", 1, 1, 1.0), ("TX", "48001", "S2", 1, 1, 1.0),
    ],
    queries.continuity_status_counts: [("OK", NEW, 1, 1, 0), ("TX", GONE, 1, 0, 1), ("TX", MOVED, 1, 1, 1), ("TX", NEW, 2, 2, 0)],
    queries.coverage_by_category: [("Emergency", 1.0, 1), ("Primary Care", 0.75, 4), ("Other", 0.5, 2)],
    queries.coverage_spread: [("Other", 1.0, 0.0, 1.0), ("Primary Care", 0.5, 0.5, 1.0), ("Emergency", 0.0, 1.0, 1.0)],
    queries.crosswalk_reasons: [("Ended", 1), ("Renamed", 1)],
    queries.deductible_by_metal: [("Bronze", 3000.0, 1), ("Silver", 1000.0, 1), ("Gold", 500.0, 1)],
    queries.deductible_by_rating_status: [("rated", 1000.0, 1), ("not_rated_new", 500.0, 1)],
    queries.gold_silver_gap: [("TX", 400.0, 175.0, 225.0)],
    queries.issuer_churn: [("TX", "10000", 2, 1, 1), ("OK", "30000", 1, 1, 0), ("TX", "20000", 1, 1, 0)],
    queries.issuer_non_continuity: [("OK", "Gamma", 1, 1, 1.0), ("TX", "10000", 1, 1, 1.0), ("TX", "Beta", 1, 1, 1.0), ("TX", "Alpha", 1, 2, 0.5)],
    queries.issuers_by_state: [("TX", 2), ("OK", 1)],
    queries.limited_choice_markets: [("OK", None, "S3", 1, 1), ("TX", "48001", "S2", 1, 1), ("TX", "48001", "S1", 1, 2), ("TX", "48003", "S1", 1, 2)],
    queries.lowest_coverage_issuers: [("TX", "Beta", 0.0, 1), ("TX", "Alpha", 0.8, 5), ("OK", "Gamma", 1.0, 1)],
    queries.metal_premium_vs_state: [("OK", "Bronze", 80.0, 80.0, 0.0), ("TX", "Silver", 175.0, 287.5, -112.5), ("TX", "Gold", 400.0, 287.5, 112.5)],
    queries.new_plan_share: [("OK", 1, 1, 1.0), ("TX", 2, 3, 2 / 3)],
    queries.oop_max_by_metal: [("Bronze", 8000.0, 1), ("Silver", 5500.0, 2), ("Gold", 4000.0, 1)],
    queries.oop_max_by_plan_type: [("HMO", 6000.0, 3), ("PPO", 5000.0, 1)],
    queries.partial_county_coverage: [("TX", "48003", "Yes", 2, 1), ("TX", "48001", "No", 3, 2)],
    queries.plan_mix: [("Bronze", 1, 25.0), ("Silver", 2, 50.0), ("Gold", 1, 25.0)],
    queries.plans_by_issuer: [("TX", "Alpha", 2), ("OK", "Gamma", 1), ("TX", "Beta", 1)],
    queries.plans_by_state: [("TX", 3), ("OK", 1)],
    queries.premium_age_curve: [
        ("Bronze", "21-29", 1, 80.0, 1.0), ("Gold", "21-29", 1, 300.0, 1.0), ("Gold", "40-49", 1, 500.0, 5 / 3),
        ("Silver", "21-29", 2, 125.0, 1.0), ("Silver", "30-39", 1, 200.0, 1.6), ("Silver", "60+", 1, 250.0, 2.0),
    ],
    queries.premium_benchmarks: [
        ("60+", "Silver", 1, 250.0), ("21-29", "Gold", 1, 300.0), ("21-29", "Silver", 2, 125.0), ("30-39", "Silver", 1, 200.0),
        ("21-29", "Bronze", 1, 80.0), ("40-49", "Gold", 1, 500.0),
    ],
    queries.premium_by_metal: [("Gold", 400.0, 2), ("Silver", 175.0, 4), ("Bronze", 80.0, 1)],
    queries.premium_by_rating: [(3, 1, 200.0), (4, 1, 150.0)],
    queries.premium_by_state: [("TX", 250.0, 6), ("OK", 80.0, 1)],
    queries.premium_difference_by_metal: [
        ("OK", "Bronze", 80.0, 80.0, 0.0), ("TX", "Silver", 175.0, 250.0, -75.0), ("TX", "Gold", 400.0, 250.0, 150.0),
    ],
    queries.premium_iqr: [("Bronze", 0.0, 80.0, 80.0), ("Silver", 75.0, 137.5, 212.5), ("Gold", 100.0, 350.0, 450.0)],
    queries.premium_variation: [("TX", 250.0, 20000**0.5, 100.0, 500.0, 6), ("OK", 80.0, None, 80.0, 80.0, 1)],
    queries.quality_status_counts: [("rated", 3), ("not_rated_new", 1)],
    queries.quality_vs_premium: [(4, 1, 150.0, 150.0), (None, 1, 400.0, 400.0), (3, 1, 200.0, 200.0)],
    queries.quantity_limited_benefits: [("Primary Care Visit", 0.5, 4), ("Dental Check-Up", 0.5, 2), ("Emergency Room Services", 0.0, 1)],
    queries.rated_premium_by_state: [("TX", 175.0, 2)],
    queries.rating_distribution: [("3", "rated", 1), ("4", "rated", 1), ("5", "rated", 1), ("NR - New-Ineligible for Scoring", "not_rated_new", 1)],
    queries.second_lowest_silver: [
        (2026, "TX", "Rating Area 1", "21", dt.date(2026, 1, 1), 2, 100.0, 150.0), (2026, "TX", "Rating Area 1", "30", dt.date(2026, 1, 1),
        1, 200.0, None), (2026, "TX", "Rating Area 1", "63", dt.date(2026, 1, 1), 1, 250.0, None),
    ],
    queries.silver_median_by_issuer: [("TX", "Beta", 200.0, 2), ("TX", "Alpha", 150.0, 2)],
    queries.silver_median_by_rating_area: [("TX", "Rating Area 1", 175.0, 4)],
    queries.silver_median_by_state: [("TX", 175.0, 4)],
    queries.single_issuer_counties: [("TX", 1), ("OK", 1)],
    queries.tobacco_surcharge: [("TX", "Silver", 1, 1.2), ("OK", "Bronze", 1, 1.0), ("TX", "Gold", 1, 1.5)],
    measures.availability_measures: [("TX", "48003", 2, 2, 1), ("TX", "48001", 3, 3, 2), ("OK", None, 1, 1, 1)],
    measures.benefit_measures: [("Primary Care", 4, 3, 0.75), ("Emergency", 1, 1, 1.0), ("Other", 2, 1, 0.5)],
    measures.dimension_counts: [(2, 3)],
    measures.history_measures: [(NEW, 3, 3, 0, 0, 3), (MOVED, 1, 1, 0, 1, 0), (GONE, 1, 0, 0, 0, 0)],
    measures.plan_measures: [("Bronze", 1, 1, 3000.0, 8000.0), ("Silver", 2, 2, 1000.0, 5500.0), ("Gold", 1, 1, 500.0, 4000.0)],
    measures.plan_premium_measures: [(4, 1, 150.0, 150.0), (None, 1, 400.0, 400.0), (3, 1, 200.0, 200.0)],
    measures.premium_measures: [("TX", 6, 250.0, 225.0, 175.0), ("OK", 1, 80.0, 80.0, None)],
    measures.quality_measures: [("rated", 3, 3, 4.0, None, None, None), ("not_rated_new", 1, 0, None, None, None, None)],
    reports.continuity_by_state: [("TX", NEW, 2), ("OK", NEW, 1), ("TX", MOVED, 1), ("TX", GONE, 1)],
    reports.continuity_summary: [(NEW, 3, 3, 0), (MOVED, 1, 1, 1), (GONE, 1, 0, 1)],
    reports.cost_exposure_by_metal: [("Bronze", 1, 3000.0, 8000.0), ("Silver", 2, 1000.0, 5500.0), ("Gold", 1, 500.0, 4000.0)],
    reports.county_opportunity: [("OK", None, 1, 1, None), ("TX", "Ander County", 3, 2, 175.0), ("TX", "Brook County", 2, 1, 150.0)],
    reports.county_plan_issuer_counts: [
        ("OK", None, None, None, 1, 1), ("TX", "Ander County", "48001", "48001", 3, 2), ("TX", "Brook County", "48003", "48003", 2, 1),
    ],
    reports.issuer_premium_position: [
        ("OK", "30000", "Gamma", "Bronze", 1, 80.0, 1), ("TX", "20000", "Beta", "Silver", 1, 200.0, 2),
        ("TX", "10000", "Alpha", "Silver", 1, 150.0, 2), ("TX", "10000", "Alpha", "Gold", 1, 400.0, 2),
    ],
    reports.issuer_presence: [("TX", 2, 0), ("OK", 1, 0)],
    reports.low_competition_count: [(4,)],
    reports.low_competition_markets: [
        ("TX", "Ander County", "S1", 2, 1), ("TX", "Brook County", "S1", 2, 1), ("OK", "S3", "S3", 1, 1),
        ("TX", "Ander County", "S2", 1, 1),
    ],
    reports.premium_by_state_metal: [("OK", "Bronze", 80.0, 1), ("TX", "Gold", 400.0, 2), ("TX", "Silver", 175.0, 4)],
    reports.premium_summary_by_metal: [("Gold", 2, 400.0, 400.0), ("Silver", 4, 175.0, 175.0), ("Bronze", 1, 80.0, 80.0)],
    reports.quality_join_coverage: [(True, 3), (False, 1)],
    reports.top_geographies: [
        ("TX", "Ander County", "S1", 2, 1), ("TX", "Brook County", "S1", 2, 1), ("OK", "S3", "S3", 1, 1),
        ("TX", "Ander County", "S2", 1, 1),
    ],
    reports.unjoined_quality_rows: [("TX", "99999", "99999TX0000001", "rated", "5")],
}
REQUESTS = {
    requests.agency_share: [("DEP", 3, 0.5), ("HPD", 3, 0.5)],
    requests.complaint_types_by_agency: [("DEP", 2, 3), ("HPD", 2, 3)],
    requests.dim_agency: [("DEP", "DEP office", 3), ("HPD", "HPD office", 3)],
    requests.dim_complaint: [("Noise", 1, 2), ("Leak", 1, 2), ("HEAT/HOT WATER", 1, 2)],
    requests.monthly_change: [(dt.datetime(2024, 1, 1), 2, None), (dt.datetime(2024, 2, 1), 4, 2)],
    requests.monthly_requests: [(dt.datetime(2024, 1, 1), 2), (dt.datetime(2024, 2, 1), 4)],
    requests.noise_vs_heat_response: [("Noise", 7.0, 2), ("Heat/Hot Water", 13.0, 2)],
    requests.online_share_by_borough: [("BRONX", 3, 1 / 3), ("QUEENS", 2, 0.5), ("UNSPECIFIED", 1, 0.0)],
    requests.open_request_backlog: [
        ("DEP", dt.date(2024, 1, 5), 1, 1, 0), ("DEP", dt.date(2024, 1, 6), 1, 1, 0), ("DEP", dt.date(2024, 2, 1), 1, 0, 1),
        ("HPD", dt.date(2024, 2, 2), 1, 0, 1), ("HPD", dt.date(2024, 2, 3), 1, 2, 0), ("HPD", dt.date(2024, 2, 4), 1, 0, 1),
    ],
    requests.repeat_addresses: [("1 Elm", "BRONX", 2), ("2 Oak", "BRONX", 1), ("2 Oak", "QUEENS", 1), ("3 Ash", "UNSPECIFIED", 1)],
    requests.request_measures: [
        ("BRONX", 3, 4.0, 16 / 3, 2 / 3, 1 / 3), ("QUEENS", 2, 24.0, 24.0, 0.5, 0.5), ("UNSPECIFIED", 1, None, None, 0.0, 0.0),
    ],
    requests.requests_by_agency: [("DEP", 3), ("HPD", 3)],
    requests.requests_by_borough: [("BRONX", 3), ("QUEENS", 2), ("UNSPECIFIED", 1)],
    requests.requests_by_channel: [("PHONE", 3), ("ONLINE", 2), ("UNKNOWN", 1)],
    requests.requests_by_complaint: [("HEAT/HOT WATER", 2), ("Leak", 2), ("Noise", 2)],
    requests.requests_by_status: [("Closed", 3), ("Open", 1), ("Pending", 1), (None, 1)],
    requests.resolution_by_agency: [("DEP", 2 / 3, 3), ("HPD", 1 / 3, 3)],
    requests.resolution_by_borough: [("BRONX", 2 / 3, 3), ("QUEENS", 0.5, 2), ("UNSPECIFIED", 0.0, 1)],
    requests.resolution_by_complaint: [("Noise", 1.0, 2), ("HEAT/HOT WATER", 0.5, 2), ("Leak", 0.0, 2)],
    requests.response_by_agency: [("HPD", 13.0, 2), ("DEP", 7.0, 2)],
    requests.response_by_agency_borough: [("HPD", "QUEENS", 24.0, 1), ("DEP", "BRONX", 7.0, 2), ("HPD", "BRONX", 2.0, 1)],
    requests.response_by_borough: [("BRONX", 4.0, 3), ("QUEENS", 24.0, 1)],
    requests.response_by_channel: [("PHONE", 3.0, 2), ("ONLINE", 17.0, 2)],
    requests.response_by_complaint: [("HEAT/HOT WATER", 13.0, 2), ("Noise", 7.0, 2)],
    requests.response_mean_median_by_borough: [("BRONX", 4.0, 16 / 3, 3), ("QUEENS", 24.0, 24.0, 1)],
    requests.response_skew: [("HEAT/HOT WATER", 13.0, 13.0, 0.0, 2), ("Noise", 7.0, 7.0, 0.0, 2)],
    requests.slowest_agencies: [("HPD", 13.0, 13.0, 2), ("DEP", 7.0, 7.0, 2)],
    requests.top_complaint_by_borough: [("BRONX", "Noise", 2), ("QUEENS", "HEAT/HOT WATER", 1), ("UNSPECIFIED", "Leak", 1)],
    requests.top_complaints_response: [("BRONX", 4.0, 3), ("QUEENS", 24.0, 1)],
    requests.unresolved_by_complaint: [("HEAT/HOT WATER", 1, 2), ("Leak", 1, 2), ("Noise", 0, 2)],
    requests.unresolved_share_by_borough: [("BRONX", 1, 3, 1 / 3), ("QUEENS", 1, 2, 0.5), ("UNSPECIFIED", 0, 1, 0.0)],
}


def lowered(job) -> dict:
    """Parameters that let a handful of rows pass."""
    return {name: 1 for name in ("min_rows", "min_plans") if name in job.__code__.co_varnames[: job.__code__.co_argcount]}


def check(found: list, expected: list) -> None:
    found, expected = (sorted(map(tuple, rows), key=str) for rows in (found, expected))
    assert len(found) == len(expected)
    for one, two in zip(found, expected):
        assert len(one) == len(two)
        for a, b in zip(one, two):
            assert a == (pytest.approx(b) if isinstance(b, float) else b), (one, two)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("market")
    for name, (rows, schema) in {**tables_of_market(), **request_table()}.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def marts(spark, folder):
    report = quality.build_marketplace_warehouse(spark, folder, folder).collect()
    assert {r.table_name: r.row_count for r in report} == {
        "dim_issuer": 3, "dim_plan": 4, "dim_metal_level": 3, "dim_benefit": 3, "dim_age_band": 7, "dim_geography": 6, "dim_plan_history": 5,
        "fact_premium": 7, "fact_plan_availability": 6, "fact_benefit_cost_sharing": 7, "fact_plan_quality_rating": 4,
    }
    assert not any(r.duplicate_keys or r.orphan_keys for r in report)
    return Marketplace.published(spark, folder, folder)


@pytest.mark.parametrize("job", MARKET, ids=lambda job: job.__name__)
def test_market_question(spark, marts, job):
    check(job(spark, marts, **lowered(job)).collect(), MARKET[job])


@pytest.mark.parametrize("job", REQUESTS, ids=lambda job: job.__name__)
def test_request_question(spark, folder, job):
    check(job(spark, folder, **lowered(job)).collect(), REQUESTS[job])


def test_raw_table_profiles(spark, folder):
    nulls = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.profile_nulls(spark, folder).collect()}
    assert nulls["plan_rates", "IndividualTobaccoRate"] == (7, 17, 4, 4 / 7) and nulls["service_requests", "status"] == (6, 12, 1, 1 / 6)
    coverage = {(r.table_name, r.column_name): (r.non_blank, r.rate) for r in quality.profile_key_coverage(spark, folder).collect()}
    assert coverage["service_area_counties", "County"] == (3, 0.75) and coverage["plan_crosswalk", "ZipCode"] == (0, 0.0)
    samples = quality.profile_samples(spark, folder).where("table_name = 'plan_rates' and column_name = 'IndividualRate'")
    # text order, five of seven different values
    assert [r.value for r in samples.orderBy("value_rank").collect()] == ["100", "150", "200", "250", "300"]
    repeated = {r.table_name: (r.duplicate_groups, r.duplicate_rows) for r in quality.profile_duplicates(spark, folder, {**quality.CANDIDATE_KEYS, "plan_rates": ("PlanId",)}).collect()}
    assert repeated["plan_rates"] == (3, 3) and repeated["plan_attributes"] == (0, 0)
    expected = spark.createDataFrame([("plan_rates", 7), ("plan_crosswalk", 3), ("other", 1)], "table_name string, expected_rows long")
    status = {r.table_name: r.status for r in quality.reconcile_row_counts(spark, folder, expected).collect()}
    assert (status["plan_rates"], status["plan_crosswalk"], status["other"], status["quality_ratings"]) == ("pass", "fail", "missing", "pass")
    age = {r.table_name: (r.age_days, r.status) for r in quality.check_freshness(spark, folder, dt.datetime(2026, 7, 5, 9)).collect()}
    # imported on 5 January at 10:00, so an hour short of 181 days
    assert set(age.values()) == {(180, "pass")}
