"""Benchmark prices, surcharges, request backlog, run quality and delivered files on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import quality
from tessera.plans.evaluation.run_quality import run_quality_scores, system_quality_summary
from tessera.plans.marketplace import build
from tessera.plans.marketplace import queries as mq
from tessera.plans.marketplace.warehouse import Marketplace
from tessera.plans.requests.queries import open_request_backlog
from tables_folder import data_root

RATES = "BusinessYear StateCode IssuerId PlanId RatingAreaId Tobacco Age RateEffectiveDate RateExpirationDate IndividualRate IndividualTobaccoRate Couple PrimarySubscriberAndOneDependent PrimarySubscriberAndTwoDependents PrimarySubscriberAndThreeOrMoreDependents SourceName ImportDate".split()
PLANS = "BusinessYear StateCode IssuerId IssuerMarketPlaceMarketingName PlanId StandardComponentId PlanMarketingName HIOSProductId NetworkId ServiceAreaId MarketCoverage DentalOnlyPlan PlanType MetalLevel TEHBDedInnTier1Individual MEHBDedInnTier1Individual DEHBDedInnTier1Individual TEHBInnTier1IndividualMOOP MEHBInnTier1IndividualMOOP DEHBInnTier1IndividualMOOP SourceName ImportDate".split()


def text_rows(names, rows):
    return [tuple(r.get(c) for c in names) for r in rows], ", ".join(f"{c} string" for c in names)


@pytest.fixture()
def market(tables):
    def rate(plan, area, price, tobacco=None, use="No Preference"):
        return {"BusinessYear": "2026", "StateCode": "OH", "IssuerId": plan[:5], "PlanId": plan, "RatingAreaId": area, "Age": "40",
                "Tobacco": use, "RateEffectiveDate": "2026-01-01", "IndividualRate": price, "IndividualTobaccoRate": tobacco}

    def plan(name, metal):
        return {"BusinessYear": "2026", "StateCode": "OH", "IssuerId": name[:5], "PlanId": name + "-01", "StandardComponentId": name, "MetalLevel": metal}

    a, b, c, gold = "11111OH0010001", "11111OH0010002", "22222OH0010001", "22222OH0010009"
    rates = [
        # two quotes of one plan count once; the cheapest plan has a free quote that is none
        rate(a, "Area 1", "300", "360"), rate(a, "Area 1", "310", use="Tobacco User/Non-Tobacco User"), rate(b, "Area 1", "350", "385"),
        rate(c, "Area 1", "0", "500"), rate(gold, "Area 1", "200", "250"),
        rate(b, "Area 2", "400"), rate(c, "Area 2", "400"),
        rate(c, "Area 3", "500"), rate(gold, "Area 4", "100"),
    ]
    return tables({
        "plan_rates": text_rows(RATES, rates),
        "plan_attributes": text_rows(PLANS, [plan(a, "Silver"), plan(b, "Silver"), plan(c, "Silver"), plan(gold, "Gold")]),
    })


def test_benchmark_is_the_second_plan(spark, market):
    found = {r.rating_area_id: (r.silver_plans, r.lowest_premium, r.benchmark_premium) for r in mq.second_lowest_silver(spark, market).collect()}
    assert found == {"Area 1": (2, 300.0, 350.0), "Area 2": (2, 400.0, 400.0), "Area 3": (1, 500.0, None)}


def test_surcharge_is_the_mean_of_ratios(spark, market):
    found = {r.metal_level: (r.premium_rows, round(r.mean_tobacco_ratio, 9)) for r in mq.tobacco_surcharge(spark, market).collect()}
    assert found == {"Silver": (2, 1.15), "Gold": (1, 1.25)}


def test_backlog_joins_versions_of_a_request(spark, tables):
    names = "unique_key created_date closed_date agency agency_name complaint_type descriptor status borough incident_zip incident_address open_data_channel_type".split()

    def request(key, created, closed=None, status="Open", agency="X"):
        day = "2024-03-{}T10:00:00.000".format
        return {"unique_key": key, "created_date": created and day(created), "closed_date": closed and day(closed), "status": status, "agency": agency}

    rows = [
        request("1", "01"), request("1", "02", "03", "Closed"), request("1", "02", "03", "Closed"),
        request("2", "01"),
        request("3", "03", "01"),  # closed before it opened: still open
        request("4", "03", "01", "Closed"),  # closed on an unknown day
        request("5", None, "03", "Closed"),
        request("1", "02", "02", agency="Y"),
    ]
    found = open_request_backlog(spark, tables({"service_requests": text_rows(names, rows)})).collect()
    assert {(r.agency, r.day.day): (r.opened, r.closed, r.backlog) for r in found} == {
        ("X", 1): (2, 0, 2), ("X", 3): (1, 1, 2), ("Y", 2): (1, 1, 0),
    }
    assert all(r.day.replace(day=1) == dt.date(2024, 3, 1) for r in found)


def test_run_quality(spark, tables):
    cell = [(0, 0, "n", "4")]
    runs = [
        (1, "s", "q", "ok", "supported_by_result_rows", None, "select 4", [("a", True), ("b", True)], ["m"], cell, 1_000_000, 0, 0),
        (2, "s", "unknown", "ok", None, "", "", [("a", True), ("b", None)], [], cell, None, None, None),
        (3, "s", "q", "error", None, "timeout", None, [], None, [], 5, None, 7),
        (4, "t", "q", "error", None, "timeout", "select", None, None, None, None, None, None),
    ]
    root = tables({
        "answer_runs": (runs, "run_id long, system string, question_id string, status string, support_status string, failure_type string, sql_text string,"
                        "validation array<struct<check:string,passed:boolean>>, metric_definitions array<string>,"
                        "rows array<struct<row_idx:int,col_idx:int,col_name:string,value:string>>, input_tokens long, cached_input_tokens long, output_tokens long"),
        "eval_questions": ([("q", ["m"], ["t"])], "question_id string, metrics array<string>, source_tables array<string>"),
    })
    found = {r.run_id: tuple(r)[2:] for r in run_quality_scores(spark, root).collect()}
    assert found == {1: (1, 1.0, 1.0, 0), 2: (0, 0.333, 0.4, 1), 3: (0, 0.0, 0.0, None), 4: (0, 0.0, 0.35, None)}
    s, t = system_quality_summary(spark, root).orderBy("system").collect()
    assert (s.runs, round(s.execution_success_rate, 6), s.unsupported_claim_rate, s.input_tokens, s.output_tokens) == (3, 0.666667, 0.5, 1_000_005, 7)
    assert [tuple(f) for f in s.failures] == [("timeout", 1)]
    assert (t.unsupported_claim_rate, t.input_tokens, t.estimated_cost_usd) == (None, 0, 0.0)


def test_stored_marts_answer_as_the_raw_tables_do(spark, tmp_path):
    root = data_root("sf0.001")
    report = {r.table_name: r for r in quality.build_marketplace_warehouse(spark, root, str(tmp_path)).collect()}
    assert len(report) == 11 and report["dim_age_band"].row_count == 7
    again = {r.table_name: r for r in quality.build_marketplace_warehouse(spark, root, str(tmp_path)).collect()}
    assert again == report
    stored = Marketplace.published(spark, str(tmp_path))
    for job in (build.fact_premium, build.dim_geography, build.fact_plan_availability, mq.gold_silver_gap, mq.single_issuer_counties, mq.second_lowest_silver):
        raw, kept = job(spark, root), job(spark, stored)
        assert raw.columns == kept.columns
        assert raw.exceptAll(kept).isEmpty() and kept.exceptAll(raw).isEmpty(), job.__name__
    assert report["fact_premium"].row_count == build.fact_premium(spark, root).count()
