"""Route stability over repeats, routing error overlap, and answer citations on small built rows."""

from __future__ import annotations

import json

from tessera.plans.evaluation.citations import build_citations_of
from tessera.plans.evaluation.stability import (
    route_error_overlap_of,
    route_repeat_accuracy_of,
    route_stability_of,
    run_routes,
)

RUNS = (
    "run_id bigint, system string, question_id string, repeat_index int, status string, failure_type string, "
    "metric_definitions array<string>, rows array<struct<row_idx:int,col_idx:int,col_name:string,value:string>>"
)
QUESTIONS = "question_id string, metrics array<string>, source_tables array<string>"


def runs_df(spark, rows):
    return spark.createDataFrame(rows, RUNS)


def questions_df(spark):
    return spark.createDataFrame(
        [("q1", ["a", "b"], ["fact_premium", "dim_plan"]), ("q2", ["c"], ["fact_premium"]), ("q3", None, None)],
        QUESTIONS,
    )


def test_stability_and_repeat_accuracy(spark):
    runs = runs_df(spark, [
        # q1: same set in both repeats but in a different order -> exact both times, two distinct routes
        (1, "s", "q1", 0, "ok", None, ["a", "b"], []),
        (2, "s", "q1", 1, "ok", None, ["b", "a"], []),
        # q2: wrong once, abstains once (NULL route counts as an abstention)
        (3, "s", "q2", 0, "ok", None, ["a"], []),
        (4, "s", "q2", 1, "error", "sql_error", None, []),
        # q3 has no gold labels: an empty route is exact
        (5, "s", "q3", 0, "ok", None, [], []),
        (6, "s", "q3", 1, "ok", None, [], []),
    ])
    routes = run_routes(runs, questions_df(spark))
    stab = {r.question_id: r for r in route_stability_of(routes).collect()}
    assert (stab["q1"].distinct_routes, stab["q1"].stable, stab["q1"].wrong_in_any_repeat) == (2, False, False)
    assert (stab["q2"].wrong_in_any_repeat, stab["q2"].wrong_in_all_repeats, stab["q2"].stable) == (True, True, False)
    assert (stab["q3"].stable, stab["q3"].wrong_in_any_repeat) == (True, False)
    acc = {r.repeat_index: r for r in route_repeat_accuracy_of(routes).collect()}
    assert acc[0].runs == 3 and abs(acc[0].exact_set_accuracy - 2 / 3) < 1e-6 and acc[0].abstentions == 1
    assert acc[1].abstentions == 2


def test_error_overlap(spark):
    runs = runs_df(spark, [
        (1, "s", "q1", 0, "ok", None, ["a", "b"], []),
        (2, "s", "q2", 0, "ok", None, ["a"], []),
        (3, "s", "q2", 1, "error", None, ["c"], []),
        (4, "t", "q1", 0, "skipped", "timeout", ["a", "b"], []),
    ])
    lexical = spark.createDataFrame(
        [("q1", ["a", "b"], ["a", "b"]), ("q2", ["c"], ["c"]), ("q2", ["c"], ["a"])],
        "question_id string, expected array<string>, predicted array<string>",
    )
    out = {(r.system, r.question_id): r for r in route_error_overlap_of(run_routes(runs, questions_df(spark)), lexical).collect()}
    assert set(out) == {("s", "q2"), ("t", "q1")}
    assert out[("s", "q2")].both_wrong and out[("s", "q2")].failed_runs == 1
    assert out[("s", "q2")].failure_types == ["none"]
    assert not out[("t", "q1")].lexical_wrong and out[("t", "q1")].failure_types == ["timeout"]


def test_citations(spark):
    cells = [(i, 0, "state_code", f"S{i}") for i in (7, 3, 1, 0, 5, 9)]
    runs = runs_df(spark, [
        (1, "s", "q1", 0, "ok", None, ["a"], cells),
        (2, "s", "q2", 0, "error", None, ["c"], cells),
    ])
    catalog = spark.createDataFrame([("a", "avg(x)")], "slug string, expression string")
    got = build_citations_of(runs, questions_df(spark), catalog).collect()
    assert {r.run_id for r in got} == {1}
    kinds = sorted((r.citation_type, r.position, r.citation_id, r.detail) for r in got)
    assert kinds[:2] == [("metric", 0, "a", "avg(x)"), ("metric", 1, "b", None)]
    table = [k for k in kinds if k[0] == "table"]
    assert [k[2] for k in table] == ["fact_premium", "dim_plan"]
    result_rows = [k for k in kinds if k[0] == "result_row"]
    # the first five rows by row index: 0, 1, 3, 5, 7
    assert [json.loads(k[3])["state_code"] for k in result_rows] == ["S0", "S1", "S3", "S5", "S7"]
