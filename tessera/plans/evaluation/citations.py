"""Data citations for answers: the metrics and source tables a question names, and the first result rows.

Each ok run gets one citation per metric label of its question (with the label's catalog
expression as detail), one per source table, and one per each of the first five rows of its result
table (by row index; the row as a JSON object). All three kinds are explodes of per-run or
per-question arrays joined on their keys; the row citations reuse the run's row maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.evaluation.cells import row_maps, with_row_rank
from tessera.sources.tables import read_table

CITED_ROWS = 5


def build_citations_of(runs: DataFrame, questions: DataFrame, catalog: DataFrame, rows: int = CITED_ROWS) -> DataFrame:
    ok = runs.where(F.col("status") == "ok")
    keyed = ok.select("run_id", "question_id").join(
        questions.select("question_id", "metrics", "source_tables"), "question_id"
    )
    metrics = keyed.select("run_id", "question_id", F.posexplode("metrics").alias("pos", "citation_id"))
    expr = catalog.select(F.col("slug").alias("citation_id"), F.col("expression").alias("detail"))
    metric_cites = metrics.join(expr, "citation_id", "left").select(
        "run_id", "question_id", F.lit("metric").alias("citation_type"), "pos", "citation_id", "detail"
    )
    table_cites = keyed.select("run_id", "question_id", F.posexplode("source_tables").alias("pos", "citation_id")).select(
        "run_id", "question_id", F.lit("table").alias("citation_type"), "pos", "citation_id",
        F.lit(None).cast("string").alias("detail"),
    )
    cells = with_row_rank(ok.select("run_id", F.inline("rows")), "run_id").where(F.col("row_rank") <= rows)
    first = row_maps(cells, "run_id").join(ok.select("run_id", "question_id"), "run_id")
    row_cites = first.select(
        "run_id", "question_id", F.lit("result_row").alias("citation_type"),
        (F.col("row_rank") - 1).alias("pos"), F.col("row_rank").cast("string").alias("citation_id"),
        F.to_json("m").alias("detail"),
    )
    out = metric_cites.unionByName(table_cites).unionByName(row_cites)
    return out.select(
        "run_id", "question_id", "citation_type", F.col("pos").cast("int").alias("position"), "citation_id", "detail"
    )


def build_citations(spark: SparkSession, root: str) -> DataFrame:
    """Citations of every ok run: its question's metrics and source tables, and its first five result rows."""
    return build_citations_of(
        read_table(spark, root, "answer_runs"),
        read_table(spark, root, "eval_questions"),
        read_table(spark, root, "metric_catalog"),
    )
