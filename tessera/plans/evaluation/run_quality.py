"""How trustworthy an answer run is by its own record: checked SQL, citations, traceability, marked claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.evaluation.scoring import usage_cost_of
from tessera.sources.tables import read_table

# Example list prices in US dollars per million tokens: uncached input, cached input, output.
SUMMARY_PRICES = (0.40, 0.10, 1.60)

# Support statuses that say openly whether result rows carry the claim.
MARKED_CLAIMS = ("supported_by_result_rows", "unsupported_claim_marked")


def _filled(values: str) -> Column:
    return F.coalesce(F.size(values) > 0, F.lit(False))


def _one(flag: Column) -> Column:
    return F.when(flag, 1).otherwise(0)


def run_quality_of(runs: DataFrame, questions: DataFrame) -> DataFrame:
    """Scores of each run; a question that is listed twice counts as one with the citations of both."""
    sources = questions.groupBy("question_id").agg(
        F.max(_filled("metrics")).alias("has_metric"), F.max(_filled("source_tables")).alias("has_table")
    )
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    kinds = [F.coalesce("has_metric", F.lit(False)), F.coalesce("has_table", F.lit(False)), _filled("rows")]
    cited = F.when(ok, sum((_one(kind) for kind in kinds), F.lit(0))).otherwise(0)
    passed = F.forall("validation", lambda check: F.coalesce(check["passed"], F.lit(False)))
    # in hundredths, so that sums are exact
    traceable = (
        35 * _one(F.coalesce(F.col("sql_text") != "", F.lit(False)))
        + 25 * _one(_filled("metric_definitions"))
        + 25 * _one(cited > 0)
        + 15 * _one(_filled("validation"))
    )
    marked = F.coalesce(F.col("support_status").isin(*MARKED_CLAIMS), F.lit(False))
    return runs.join(sources, "question_id", "left").select(
        "run_id",
        "system",
        _one(_filled("validation") & passed).alias("sql_valid"),
        F.round(cited / 3, 3).alias("citation_coverage"),
        (traceable / 100).alias("traceability"),
        F.when(ok, _one(~marked)).alias("unsupported_claim"),
    )


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per run: whether its SQL passed every check, citation coverage, traceability and unmarked claims."""
    return run_quality_of(read_table(spark, root, "answer_runs"), read_table(spark, root, "eval_questions"))


def system_quality_summary(spark: SparkSession, root: str, prices: tuple = SUMMARY_PRICES) -> DataFrame:
    """Per system: success and quality rates over all runs, tokens, cost, and runs per type of failure."""
    runs = read_table(spark, root, "answer_runs")
    scores = run_quality_of(runs, read_table(spark, root, "eval_questions"))
    rates = scores.groupBy("system").agg(
        F.avg("sql_valid").alias("sql_valid_rate"),
        F.avg("citation_coverage").alias("citation_coverage"),
        F.avg("traceability").alias("traceability"),
        F.avg("unsupported_claim").alias("unsupported_claim_rate"),
    )
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    success = runs.groupBy("system").agg(F.count("*").alias("runs"), F.avg(_one(ok)).alias("execution_success_rate"))
    zero = F.lit(0).cast("bigint")
    usage = usage_cost_of(runs, prices).groupBy("system").agg(
        F.coalesce(F.sum("input_tokens"), zero).alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), zero).alias("output_tokens"),
        F.coalesce(F.sum("estimated_cost_usd"), F.lit(0.0)).alias("estimated_cost_usd"),
    )
    # counted before they are gathered: a list holds one entry per type, not per run
    failures = (
        runs.where("failure_type <> ''")
        .groupBy("system", "failure_type")
        .agg(F.count("*").alias("runs"))
        .groupBy("system")
        .agg(F.sort_array(F.collect_list(F.struct("failure_type", "runs"))).alias("failures"))
    )
    joined = success
    for part in (rates, usage, failures):
        part = part.withColumnRenamed("system", "_system")
        joined = joined.join(part, F.col("system").eqNullSafe(F.col("_system")), "left").drop("_system")
    none = F.array().cast("array<struct<failure_type:string,runs:bigint>>")
    return joined.select(
        "system",
        "runs",
        "execution_success_rate",
        "sql_valid_rate",
        "citation_coverage",
        "traceability",
        "unsupported_claim_rate",
        "input_tokens",
        "output_tokens",
        "estimated_cost_usd",
        F.coalesce("failures", none).alias("failures"),
    )
