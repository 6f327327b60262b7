"""Large steps are spread over tasks: neither the driver nor one task holds most of a table. All rows are made up."""

from __future__ import annotations

import re

import pytest

from tessera.operators.checks import unique_violations
from tessera.plans import quality
from tessera.plans.evaluation import stability
from tessera.plans.marketplace import build, measures, queries
from tessera.plans.marketplace.warehouse import Marketplace

from small_market import tables_of_market

QUESTIONS = "question_id string, question string, metrics array<string>, paraphrases array<string>"
CATALOG = "slug string, name string, expression string, dimensions array<string>, caveats array<string>"
RUNS = "run_id bigint, system string, question_id string, repeat_index int, status string, failure_type string, metric_definitions array<string>"
ROUTED = [
    stability.route_error_overlap,
]


def mart_to_store(spark, root):
    """The premium mart as jobs store it that build all marts."""
    return Marketplace.read(spark, root).mart("fact_premium")


PREMIUMS = [
    mart_to_store,
    build.fact_premium,
    quality.check_non_negative_premiums,
    measures.plan_premium_measures,
    queries.quality_vs_premium,
    queries.premium_by_state,
    queries.premium_variation,
]


def plan_of(frame, capsys) -> str:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", ROUTED, ids=lambda job: job.__name__)
def test_features_of_texts_are_not_broadcast(spark, tables, capsys, job):
    root = tables({
        "eval_questions": ([("Q1", "silver premium", ["silver"], ["premium of silver", "zzz"])], QUESTIONS),
        "metric_catalog": ([("silver", "Silver premium", "median", [], []), ("issuers", "Issuers", "count", [], [])], CATALOG),
        "answer_runs": ([(1, "s", "Q1", 0, "ok", None, ["silver"])], RUNS),
    })
    plan = plan_of(job(spark, root), capsys)
    assert re.search(r"SortMergeJoin \[feature#", plan) and not re.search(r"BroadcastHashJoin \[feature#", plan)


DEALT = r"Exchange hashpartitioning\(business_year#[^\n]*rate_expiration_date#[^\n]*REPARTITION_BY_NUM"


@pytest.mark.parametrize("job", PREMIUMS, ids=lambda job: job.__name__)
def test_rates_are_dealt_out_before_they_are_aggregated(spark, tables, capsys, job):
    plan = plan_of(job(spark, tables(tables_of_market())), capsys)
    assert re.search(DEALT, plan)


@pytest.mark.parametrize("job, grain", [(build.fact_benefit_cost_sharing, "coins_inn_tier1"), (build.fact_plan_availability, "zip_codes")], ids=["benefits", "availability"])
def test_rows_are_dealt_out_before_repeats_are_dropped(spark, tables, capsys, job, grain):
    plan = plan_of(job(spark, tables(tables_of_market())), capsys)
    assert re.search(rf"Exchange hashpartitioning\([^\n]*{grain}#[^\n]*REPARTITION_BY_NUM", plan)


def test_check_suite_deals_rates_out_too(spark, tables, capsys, monkeypatch):
    marts = []
    monkeypatch.setattr(quality, "stored", lambda mart: marts.append(mart) or mart)
    quality.check_suite(spark, tables(tables_of_market()))
    premiums = next(mart for mart in marts if "premium_key" in mart.columns)
    assert re.search(DEALT, plan_of(premiums, capsys))


def test_unique_keys_are_dealt_out_before_they_are_counted(spark, capsys):
    keys = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    found = unique_violations(keys, "id")
    assert re.search(r"Exchange hashpartitioning\(key_value#[^\n]*REPARTITION_BY_NUM", plan_of(found, capsys))
    assert [tuple(r) for r in found.collect()] == [("b", 2)]
