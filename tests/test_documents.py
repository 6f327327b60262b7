"""Answer runs and gold answers kept as JSON documents, on made-up answers."""

from __future__ import annotations

import json

import pytest

from tessera.plans.evaluation.documents import EXPORTED, RUN, read_documents, read_gold, rescore_experiment
from tessera.sources.published import latest_version, published_folder

CELLS = "array<struct<row_idx:int,col_idx:int,col_name:string,value:string>>"
GOLD = [(0, 0, "n", "5")]
WRONG = [(0, 0, "n", "6")]


def run(run_id: int, system: str, question: str | None, status: str, rows: list, answer: str | None = "It's 5.") -> tuple:
    return (run_id, "e1", system, question, 0, status, None, None, None, answer, 0.5, [], ["m"], rows, None, None, 3)


@pytest.fixture()
def root(tables):
    runs = [
        run(1, "a", "q1", "ok", GOLD), run(2, "a", "q1", "ok", WRONG), run(3, "a", "q2", "error", []),
        run(4, "b", "q1", "ok", GOLD, 'Line one\n"quoted", Zoë \\ 日本'), run(5, "b", "q3", "ok", GOLD, None), run(6, "b", "gone", "ok", GOLD, ""),
    ]
    questions = [("q1", "easy", GOLD, ["m1", "m2"]), ("q2", "easy", GOLD, ["m1"]), ("q3", "hard", GOLD, ["m1", "m3", "other"])]
    catalog = [("m1", "plans"), ("m2", "plans"), ("m3", "requests")]
    return tables({
        "answer_runs": (runs, RUN),
        "eval_questions": (questions, f"question_id string, difficulty string, gold_rows {CELLS}, metrics array<string>"),
        "metric_catalog": (catalog, "slug string, domain string"),
    })


def test_experiment_is_scored_from_its_documents(spark, root, tmp_path):
    result = rescore_experiment(spark, root, str(tmp_path))
    assert result.columns == ["experiment_id", "system", "difficulty", "domain", "questions", "runs", "end_to_end_match"]
    assert {tuple(r)[1:] for r in result.collect()} == {
        ("a", "easy", "plans", 2, 3, 0.25),  # q1 scores 1 and 0, q2 failed
        ("b", "easy", "plans", 1, 1, 1.0), ("b", "hard", "mixed", 1, 1, 1.0), ("b", None, None, 1, 1, 0.0),
    }
    folder = latest_version(spark, published_folder(spark, "experiment", str(tmp_path)))
    given = spark.read.parquet(f"{root}/answer_runs.parquet")
    kept, unfit = read_documents(spark, f"{folder}/documents/runs", RUN)
    assert kept.exceptAll(given).isEmpty() and given.exceptAll(kept).isEmpty() and unfit.isEmpty()
    table = spark.read.csv(f"{folder}/export/table", header=True, multiLine=True, escape='"', nullValue="\\N", emptyValue="")
    assert table.columns == list(EXPORTED)
    exported, _ = read_documents(spark, f"{folder}/export/runs", RUN)
    texts = exported.selectExpr(*(f"cast({c} as string) {c}" for c in EXPORTED))
    assert table.count() == 6 and table.exceptAll(texts).isEmpty()


def test_unfit_gold_documents_are_set_aside_and_counted(spark, tmp_path):
    lines = [json.dumps({"question_id": "q1", "gold_rows": [{"row_idx": 0, "col_idx": 0, "col_name": "n", "value": None}]}),
             "", json.dumps({"gold_rows": []}), json.dumps({"question_id": None}), '["q1", "q2"]', '{"question_id": "q', '{"question_id": "q3", "gold_rows": 7}']
    (tmp_path / "gold.json").write_text("\n".join(lines))
    answers, left_out = read_gold(spark, str(tmp_path))
    assert [(r.question_id, len(r.gold_rows), r.difficulty) for r in answers.collect()] == [("q1", 1, None)]
    assert {(r.reason, r.documents) for r in left_out.collect()} == {("no question_id", 2), ("no document", 4)}
