"""How stable a system's metric routes are over repeats, and where its routing errors meet the lexical router's.

A run's route is the ordered list of metric labels it used (``metric_definitions``); the expected
route is the question's gold label set. A route is exact when the two label sets are equal and an
abstention when it is empty. Everything is grouped by system and question (or repeat), so the
work is one pass over the runs plus a join to the questions on their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.evaluation.routing import THRESHOLD, TOP_K, route_questions
from tessera.sources.tables import read_table


def _empty() -> Column:
    return F.array().cast("array<string>")


def exact_set(predicted: Column, expected: Column) -> Column:
    """Whether two label lists hold the same set of labels (order and repeats ignored)."""
    return F.array_sort(F.array_distinct(predicted)) == F.array_sort(F.array_distinct(expected))


def run_routes(runs: DataFrame, questions: DataFrame) -> DataFrame:
    """Per run: system, question, repeat, predicted and expected labels, exact and abstained flags."""
    expected = questions.select("question_id", F.coalesce("metrics", _empty()).alias("expected"))
    r = runs.select(
        "run_id", "system", "question_id", "repeat_index", "status", "failure_type",
        F.coalesce("metric_definitions", _empty()).alias("predicted"),
    ).join(expected, "question_id", "left")
    e = F.coalesce("expected", _empty())
    return r.select(
        "run_id", "system", "question_id", "repeat_index", "status", "failure_type", "predicted",
        e.alias("expected"),
        exact_set(F.col("predicted"), e).alias("exact"),
        (F.size("predicted") == 0).alias("abstained"),
    )


def route_repeat_accuracy_of(routes: DataFrame) -> DataFrame:
    return routes.groupBy("system", "repeat_index").agg(
        F.count(F.lit(1)).alias("runs"),
        F.round(F.avg(F.col("exact").cast("double")), 6).alias("exact_set_accuracy"),
        F.count_if("abstained").alias("abstentions"),
    )


def route_repeat_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per system and repeat: runs, exact metric-set accuracy of the routes and abstentions."""
    q = read_table(spark, root, "eval_questions")
    return route_repeat_accuracy_of(run_routes(read_table(spark, root, "answer_runs"), q))


def route_stability_of(routes: DataFrame) -> DataFrame:
    distinct = F.count_distinct(F.array_join("predicted", "\u0001"), F.size("predicted"))
    return routes.groupBy("system", "question_id").agg(
        F.count(F.lit(1)).alias("repeats"),
        distinct.alias("distinct_routes"),
        (distinct == 1).alias("stable"),
        F.bool_or(~F.col("exact")).alias("wrong_in_any_repeat"),
        F.bool_and(~F.col("exact")).alias("wrong_in_all_repeats"),
    )


def route_stability(spark: SparkSession, root: str) -> DataFrame:
    """Per system and question: repeats, distinct ordered routes, whether stable, ever wrong, always wrong."""
    q = read_table(spark, root, "eval_questions")
    return route_stability_of(run_routes(read_table(spark, root, "answer_runs"), q))


def route_error_overlap_of(routes: DataFrame, lexical: DataFrame) -> DataFrame:
    """Questions where a system's route or result fails, or the lexical router misroutes.

    ``lexical`` has one row per routed text with question_id, predicted and expected labels; a
    question is a lexical miss when any of its texts is routed to a different label set.
    """
    lex = lexical.groupBy("question_id").agg(
        F.bool_or(~exact_set(F.col("predicted"), F.col("expected"))).alias("lexical_wrong")
    )
    per = routes.groupBy("system", "question_id").agg(
        F.bool_or(~F.col("exact")).alias("system_wrong_any_repeat"),
        F.count_if(F.col("status") != "ok").alias("failed_runs"),
        F.array_sort(
            F.collect_set(F.when(F.col("status") != "ok", F.coalesce("failure_type", F.lit("none"))))
        ).alias("failure_types"),
    )
    joined = per.join(lex, "question_id", "left")
    lexical_wrong = F.coalesce("lexical_wrong", F.lit(False))
    out = joined.select(
        "system",
        "question_id",
        lexical_wrong.alias("lexical_wrong"),
        "system_wrong_any_repeat",
        (lexical_wrong & F.col("system_wrong_any_repeat")).alias("both_wrong"),
        "failed_runs",
        "failure_types",
    )
    return out.where(F.col("lexical_wrong") | F.col("system_wrong_any_repeat") | (F.col("failed_runs") > 0))


def route_error_overlap(
    spark: SparkSession, root: str, threshold: float = THRESHOLD, k: int = TOP_K
) -> DataFrame:
    """Per system, the questions it misroutes or fails, and whether the lexical router misroutes them too."""
    q = read_table(spark, root, "eval_questions")
    routes = run_routes(read_table(spark, root, "answer_runs"), q)
    return route_error_overlap_of(routes, route_questions(spark, root, threshold, k))
