"""Pairing of nearly equal result tables, against trying every order of rows."""

from __future__ import annotations

import itertools
import random

import pytest

from tessera.plans.evaluation.compare import match_results

CELLS = "array<struct<row_idx:int,col_idx:int,col_name:string,value:string>>"


def cells(names: list[str], *rows: tuple) -> list[tuple]:
    return [(i, j, name, value) for i, row in enumerate(rows) for j, (name, value) in enumerate(zip(names, row))]


@pytest.fixture()
def root(tables):
    """Made-up answers to one question with three gold rows, and to one without a gold answer."""
    names = ["area", "price"]
    gold = cells(names, ("North", "1,200.50"), ("South", "0.25"), (None, "7"))
    answers = [
        gold,
        cells(names, ("none", "7.000001"), (" NORTH", "$1200.5"), ("south", "25%")),
        cells(names, ("north", "1200.5"), ("south", "0.25")),
        cells(names, ("north", "1200.5"), ("south", "0.26"), (None, "7")),
        cells(["price", "area"], ("1200.5", "north"), ("0.25", "south"), ("7", None)),
        cells(["area", "price", "area"], *[(a, b, a) for a, b in (("North", "1200.5"), ("South", "0.25"), (None, "7"))]),
        cells(["region", "price"], ("North", "1200.5"), ("South", "0.25"), (None, "7")),
        [],
    ]
    runs = [(k, "s", "q", "ok", rows) for k, rows in enumerate(answers)] + [(8, "s", "empty", "ok", gold), (9, "s", "unknown", "ok", gold), (10, "s", "q", "error", gold)]
    return tables({
        "answer_runs": (runs, f"run_id long, system string, question_id string, status string, rows {CELLS}"),
        "eval_questions": ([("q", gold), ("empty", [])], f"question_id string, gold_rows {CELLS}"),
    })


def test_match_of_whole_results(spark, root):
    got = {r.run_id: (r.strict_match, r.rank_match) for r in match_results(spark, root).collect()}
    assert got == {
        0: (True, True), 1: (True, False), 2: (False, False), 3: (False, False), 4: (True, True),
        5: (False, False), 6: (False, False), 7: (False, False), 8: (None, None), 9: (None, None),
    }
